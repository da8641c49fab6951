"""Graph jobs match brute-force reference implementations."""

import logging
import random

import pytest

from ridgemill.plans import graphs
from tests import brute_force
from tests.invented import make_timestamp
from tests.support import assert_same_rows, read_input_rows, write_tables


def _write_chain_and_hub_graph(data_dir, chain_length: int) -> str:
    """Write a chain with increasing scores and labelled endpoints, plus a separate star graph."""
    image_ids = [f"i{number}" for number in random.Random(5).sample(range(900), 900)]
    chain, (hub, *spokes) = image_ids[:chain_length], image_ids[chain_length:]
    edges = [(a, b, 40 + index) for index, (a, b) in enumerate(zip(chain, chain[1:]))]
    edges = [(a, b, s) if s % 2 else (b, a, s) for a, b, s in edges]
    edges += [(hub, spoke, 50) for spoke in spokes]
    return write_tables(
        data_dir,
        images=[
            {"image_id": image_id, "loaded_at": make_timestamp()}
            for image_id in image_ids
        ],
        score_history=[
            (f"s{index}", 1, *edge, make_timestamp())
            for index, edge in enumerate(edges)
        ],
        finger_labels=[(chain[0], 2, 1), (chain[-1], 1, 1)],
    )


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    return _write_chain_and_hub_graph(tmp_path_factory.mktemp("chain"), 15)


@pytest.fixture(params=["sample", "awkward", "chain"])
def graph_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def _get_bfs_levels_by_image(data_dir: str) -> dict[str, list[set[str]]]:
    images = {image["image_id"] for image in read_input_rows(data_dir, "images")}
    adjacency = brute_force.build_adjacency(
        read_input_rows(data_dir, "score_history"), images
    )
    return {image: brute_force.get_bfs_levels(image, adjacency) for image in images}


def test_clusters_match_connected_components(spark, graph_dir):
    clusters = {
        image: set().union(*levels)
        for image, levels in _get_bfs_levels_by_image(graph_dir).items()
    }
    expected = [
        (image, min(cluster), len(cluster)) for image, cluster in clusters.items()
    ]
    assert_same_rows(graphs.identity_clusters(spark, graph_dir), expected)


def test_long_chain_converges_in_few_iterations(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "ridgemill"):
        clusters = graphs.identity_clusters(
            spark, _write_chain_and_hub_graph(tmp_path, 601)
        )
    assert_same_rows(
        clusters.groupBy("cluster_id").count().select("count"), [(299,), (601,)]
    )
    assert 2 <= len(caplog.records) <= 16


def test_labels_propagate_from_nearest_labelled_images(spark, graph_dir):
    labels = {
        row["image_id"]: row["finger_id"]
        for row in read_input_rows(graph_dir, "finger_labels")
    }

    def find_nearest_label(levels: list[set[str]]) -> tuple:
        for hops, level in enumerate(levels):
            if finger_ids := {labels[image] for image in level if image in labels}:
                return min(finger_ids), hops, len(finger_ids) > 1
        return None, None, None

    levels_by_image = _get_bfs_levels_by_image(graph_dir)
    expected = [
        (image, *find_nearest_label(levels_by_image[image]))
        for image in levels_by_image
        if image not in labels
    ]
    assert_same_rows(graphs.propagate_finger_labels(spark, graph_dir), expected)


def test_assignment_matches_greedy_reference(spark, graph_dir):
    pair_scores = brute_force.find_matching_pairs(
        read_input_rows(graph_dir, "score_history")
    )
    assigned = {}
    for probe, gallery in sorted(
        pair_scores, key=lambda pair: (-pair_scores[pair], pair)
    ):
        if probe not in assigned and gallery not in assigned.values():
            assigned[probe] = gallery
    expected = [(*pair, pair_scores[pair]) for pair in assigned.items()]
    assert_same_rows(graphs.assign_one_to_one(spark, graph_dir), expected)
