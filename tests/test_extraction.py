"""Templates extracted from images match a pixel-by-pixel reference implementation."""

import cmath
import math
import random
from collections import defaultdict
from ridgemill.plans import extraction
from tests import brute_force
from tests.brute_force import md5
from tests.invented import make_timestamp, encode_png
from tests.support import (
    assert_same_rows,
    read_input_rows,
    read_output_table,
    write_tables,
)


def test_templates_match_brute_force_and_failures_are_isolated(
    spark, data_dir, out_dir
):
    expected = [
        (image["image_id"], md5(image["image_id"]), *brute_force.extract(image["png"]))
        for image in read_input_rows(data_dir, "images")
    ]
    assert_same_rows(extraction.extract_templates(spark, data_dir, out_dir), expected)

    templates = read_output_table(spark, out_dir, "templates").select("image_id", "xyt")
    assert_same_rows(
        templates, [(image_id, xyt) for image_id, _, ok, _, xyt in expected if ok]
    )
    failures = read_output_table(spark, out_dir, "extraction_failures").filter(
        "failure_reason != ''"
    )
    assert_same_rows(
        failures.select("image_id"), [row[:1] for row in expected if not row[2]]
    )


def test_block_maps_match_brute_force(spark, data_dir):
    decoded_images = {
        i["image_id"]: brute_force.decode(i["png"])
        for i in read_input_rows(data_dir, "images")
    }
    expected = [
        (image_id, *brute_force.compute_flow_maps(pixels))
        for image_id, pixels in decoded_images.items()
        if pixels and min(len(pixels), len(pixels[0])) >= 8
    ]
    assert_same_rows(extraction.image_block_maps(spark, data_dir), expected)


def test_audit_matches_brute_force(spark, data_dir):
    expected = []
    for image in read_input_rows(data_dir, "images"):
        status, header, _ = brute_force.audit_png(image["png"])
        size = None if image["png"] is None else len(image["png"])
        expected.append((image["image_id"], status, *header, size))
    assert_same_rows(extraction.picture_audit(spark, data_dir), expected)


def _get_pending_images(data_dir: str) -> list[tuple]:
    templates_by_image = defaultdict(list)
    for template in read_input_rows(data_dir, "templates"):
        templates_by_image[template["image_id"]].append(template)
    rows = []
    for image in read_input_rows(data_dir, "images"):
        templates = templates_by_image[image["image_id"]]
        success_times = [t["extracted_at"] for t in templates if t["xyt"] is not None]
        if not any(time >= image["loaded_at"] for time in success_times):
            reason = "stale" if success_times else "failed" if templates else "missing"
            rows.append((image["image_id"], reason, *brute_force.extract(image["png"])))
    return rows


def test_extracts_only_pending_images_and_retries_only_failures(
    spark, awkward_dir, out_dir
):
    pending = _get_pending_images(awkward_dir)
    assert {row[1] for row in pending} >= {"stale", "missing"}
    assert_same_rows(
        extraction.extract_missing_templates(spark, awkward_dir, out_dir), pending
    )

    expected_updates = {image_id: xyt for image_id, _, ok, _, xyt in pending if ok}
    after = read_output_table(spark, out_dir, "templates").toArrow().to_pylist()
    before = read_input_rows(awkward_dir, "templates")
    assert_same_rows(
        *(
            [t.values() for t in rows if t["image_id"] not in expected_updates]
            for rows in (after, before)
        )
    )
    actual_updates = [
        (t["image_id"], t["xyt"]) for t in after if t["image_id"] in expected_updates
    ]
    assert_same_rows(actual_updates, expected_updates.items())

    rerun_df = extraction.extract_missing_templates(spark, awkward_dir, out_dir)
    assert_same_rows(
        rerun_df, [row for row in pending if row[0] not in expected_updates]
    )


def _make_single_minutia_png(
    rng: random.Random, degrees: float, location: complex
) -> bytes:
    """Render noisy ridges oriented at ``degrees``, darker on the left than on the right."""
    wave_vector = cmath.rect(0.8, -math.radians(degrees + 90))

    def compute_intensity(point: complex) -> int:
        wave = math.cos((point * wave_vector).real + cmath.phase(point - location))
        return int(85 + 1.3 * point.real + 60 * wave) + rng.randint(-20, 20)

    return encode_png(
        [[compute_intensity(complex(x, y)) for x in range(64)] for y in range(64)]
    )


def test_full_templates_detect_synthetic_minutiae_and_directions(spark, tmp_path):
    rng = random.Random(3)
    true_locations = {
        str(step): complex(rng.uniform(20, 44), rng.uniform(20, 44))
        for step in range(16)
    }
    images = [
        (
            key,
            None,
            None,
            None,
            _make_single_minutia_png(rng, int(key) * 11.25, location),
            make_timestamp(),
        )
        for key, location in true_locations.items()
    ]
    rows = extraction.extract_full_templates(
        spark, write_tables(tmp_path, images=images)
    ).collect()

    true_positives = false_positives = 0
    for row in rows:
        directions = list(map(int, row.dm.split()))
        # Both gradients share a base pixel, whose noise can bias the direction by up to one step.
        assert (max(directions, key=directions.count) - int(row.image_id)) % 16 in (
            15,
            0,
            1,
        )
        points = [complex(x, y) for x, y, _, _ in brute_force.minutiae(row.xyt)]
        num_nearby = sum(
            abs(point - true_locations[row.image_id]) <= 8 for point in points
        )
        true_positives = true_positives + bool(num_nearby)
        false_positives = false_positives + len(points) - num_nearby
    assert true_positives >= 15 and false_positives <= len(rows)


def test_full_templates_have_eight_consistent_components(spark, awkward_dir):
    images = read_input_rows(awkward_dir, "images")
    decoded_images = {
        image["image_id"]: brute_force.decode(image["png"]) for image in images
    }
    rows = extraction.extract_full_templates(spark, awkward_dir).collect()
    assert sorted(row.image_id for row in rows) == sorted(decoded_images)

    for row in rows:
        pixels = decoded_images[row.image_id]
        assert row.ok == bool(pixels and min(len(pixels), len(pixels[0])) >= 8)
        if not row.ok:
            assert row.failure_reason and row.xyt is None
            continue
        width, height = len(pixels[0]), len(pixels)
        header = f"P4\n{width} {height}\n".encode()
        assert (
            row.brw.startswith(header)
            and len(row.brw) == len(header) + -(-width // 8) * height
        )
        assert (row.dm, row.lcm) == brute_force.compute_flow_maps(pixels)
        for block_map, allowed in ((row.hcm, "01"), (row.lfm, "01"), (row.qm, "01234")):
            assert len(block_map.split()) == len(row.dm.split()) and {
                *block_map.split()
            } <= {*allowed}
        locations = sorted(f"{x},{y}" for x, y, _, _ in brute_force.minutiae(row.xyt))
        assert locations == sorted(line[:-2] for line in row.min_text.split())
        assert len(locations) == row.minutiae
