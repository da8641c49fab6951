"""Brute-force Python reference implementations that share no code with the library."""

import cmath
import hashlib
import math
import re
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import permutations, product

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
NEIGHBOUR_OFFSETS = (
    (0, -1),
    (1, -1),
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
)


def md5(value: str | bytes) -> str:
    return hashlib.md5(value.encode() if isinstance(value, str) else value).hexdigest()


def is_sampled(group_name: str, key, fraction: float) -> bool:
    return int(md5(f"{group_name}:{key}")[:8], 16) < fraction * 2**32


def predict_pixel(filter_type: int, image: list, x: int, y: int) -> int:
    """Return the pixel value predicted by a PNG scanline filter."""
    left = image[y][x - 1] if x else 0
    up = image[y - 1][x] if y else 0
    upper_left = image[y - 1][x - 1] if x and y else 0
    if filter_type < 4:
        return (0, left, up, (left + up) // 2)[filter_type]
    return min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )


def audit_png(png: bytes | None) -> tuple[str, tuple, bytes]:
    """Return a PNG's status, header (width, height, depth, colour type) and compressed pixels."""
    empty_result = (None,) * 4, b""
    if not png:
        return "absent", *empty_result
    if png[:8] != PNG_SIGNATURE:
        return "not_png", *empty_result
    chunks, rest = [], png[8:]
    while not chunks or chunks[-1][0] != b"IEND":
        size = int.from_bytes(rest[:4])
        content = rest[4 : 8 + size]
        checksum = rest[8 + size : 12 + size]
        rest = rest[12 + size :]
        if checksum != zlib.crc32(content).to_bytes(4):
            return "damaged", *empty_result
        chunks.append((content[:4], content[4:]))
    if chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        return "damaged", *empty_result
    *header, _, _, interlace = struct.unpack(">IIBBBBB", chunks[0][1])
    status = "ok" if (*header[2:], interlace) == (8, 0, 0) else "unsupported"
    return (
        status,
        tuple(header),
        b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT"),
    )


@cache
def decode(png: bytes | None) -> list[list[int]] | None:
    status, (width, height, _, _), compressed = audit_png(png)
    try:
        raw = zlib.decompress(compressed)
    except zlib.error:
        return None
    if status != "ok" or not width * height or len(raw) != height * (width + 1):
        return None
    image = [[] for _ in range(height)]
    for y, x in product(range(height), range(width)):
        filter_type = raw[y * (width + 1)]
        residual = raw[y * (width + 1) + 1 + x]
        if filter_type > 4:
            return None
        image[y].append((residual + predict_pixel(filter_type, image, x, y)) % 256)
    return image


def _get_pixel_neighbours(pixels: set, x: int, y: int) -> list[bool]:
    return [(x + dx, y + dy) in pixels for dx, dy in NEIGHBOUR_OFFSETS]


def _count_transitions(neighbours: list[bool]) -> int:
    return sum(neighbours[i] and not neighbours[i - 1] for i in range(8))


def skeletonize(pixels: set) -> set:
    """Apply the standard Zhang-Suen thinning algorithm."""

    def is_removable(neighbours: list[bool], first_pass: bool) -> bool:
        n, e, s, w = neighbours[::2]
        triples = ((n, e, s), (e, s, w)) if first_pass else ((n, e, w), (n, s, w))
        return (
            2 <= sum(neighbours) <= 6
            and _count_transitions(neighbours) == 1
            and not any(map(all, triples))
        )

    while True:
        previous = pixels
        for first_pass in (True, False):
            pixels = {
                pixel
                for pixel in pixels
                if not is_removable(_get_pixel_neighbours(pixels, *pixel), first_pass)
            }
        if pixels == previous:
            return pixels


@cache
def extract(png: bytes | None) -> tuple[bool, int | None, str | None]:
    """Extract minutiae from a PNG and return (is readable, minutiae count, XYT text)."""
    image = decode(png)
    if image is None:
        return False, None, None
    width = len(image[0])
    height = len(image)
    total_intensity = sum(map(sum, image))
    coordinates = product(range(width), range(height))
    skeleton = skeletonize(
        {
            (x, y)
            for x, y in coordinates
            if image[y][x] * width * height < total_intensity
        }
    )
    window = list(product(range(-2, 3), repeat=2))
    xyt_lines = []
    for x, y in sorted(skeleton):
        if (
            4 <= x < width - 4
            and 4 <= y < height - 4
            and _count_transitions(_get_pixel_neighbours(skeleton, x, y)) in (1, 3)
        ):
            dx, dy = map(
                sum, zip(*((i, j) for i, j in window if (x + i, y + j) in skeleton))
            )
            intensities = [image[y + j][x + i] for i, j in window]
            theta = round(math.degrees(math.atan2(dy, dx))) % 360
            xyt_lines.append(
                f"{x} {y} {theta} {100 * (max(intensities) - min(intensities)) // 255}\n"
            )
    return True, len(xyt_lines), "".join(xyt_lines)


def compute_flow_maps(image: list[list[int]]) -> tuple[str, str]:
    """Return the direction map and low-contrast map of a greyscale image."""

    def compute_block_flow(top: int, left: int) -> tuple[int, int]:
        block = [row[left : left + 8] for row in image[top : top + 8]]
        if max(map(max, block)) - min(map(min, block)) < 40:
            return -1, 1
        cosine = sine = 0
        for y, x in product(range(7), repeat=2):
            gx = block[y][x + 1] - block[y][x]
            gy = block[y + 1][x] - block[y][x]
            cosine = cosine + gx * gx - gy * gy
            sine = sine + 2 * gx * gy
        direction_bin = round((math.degrees(math.atan2(sine, cosine)) / 2 + 90) / 11.25)
        return direction_bin % 16 if cosine or sine else -1, 0

    row_offsets = range(0, len(image) - 7, 8)
    column_offsets = range(0, len(image[0]) - 7, 8)
    blocks = [
        [compute_block_flow(top, left) for left in column_offsets]
        for top in row_offsets
    ]
    return tuple(
        "".join(
            " ".join(str(values[map_index]) for values in row) + "\n" for row in blocks
        )
        for map_index in (0, 1)
    )


def minutiae(xyt: str | None) -> set[tuple[int, ...]]:
    lines = (re.findall(r"[^ \t\r]+", line) for line in (xyt or "").split("\n"))
    return {
        tuple(map(int, tokens))
        for tokens in lines
        if len(tokens) == 4
        and all(re.fullmatch("[0-9]{1,4}", token) for token in tokens)
    }


@cache
def edges(xyt: str | None) -> list[tuple[int, int, int]]:
    features = []
    for a, b in product(minutiae(xyt), repeat=2):
        dx, dy = b[0] - a[0], b[1] - a[1]
        if a[:2] < b[:2] and dx * dx + dy * dy <= 75 * 75:
            direction = round(math.degrees(math.atan2(dy, dx)))
            features.append(
                (math.isqrt(dx * dx + dy * dy) // 6, direction - a[2], direction - b[2])
            )
    return features


def angular_distance(first: int, second: int) -> int:
    return min((first - second) % 360, (second - first) % 360)


@cache
def edge_score(probe_xyt: str | None, gallery_xyt: str | None) -> int:
    return sum(
        p[0] == g[0]
        and angular_distance(p[1], g[1]) <= 11
        and angular_distance(p[2], g[2]) <= 11
        for p, g in product(edges(probe_xyt), edges(gallery_xyt))
    )


@cache
def _build_edges(xyt: str | None) -> list[tuple]:
    """Return each edge in both directions, with its endpoint minutiae, length and relative angles."""
    directed_edges = []
    for a, b in permutations(sorted(minutiae(xyt)), 2):
        if 0 < (length := math.sqrt((b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2)) <= 75:
            direction = round(math.degrees(math.atan2(b[1] - a[1], b[0] - a[0])))
            directed_edges.append((a, b, length, direction - a[2], direction - b[2]))
    return directed_edges


def _estimate_alignment(edge_matches: list[tuple]) -> tuple[complex, complex, complex]:
    point_pairs = [
        (complex(*p[:2]), complex(*g[:2]))
        for edge_match in edge_matches
        for g, p in edge_match
    ]
    probe_centroid, gallery_centroid = (
        sum(points) / len(point_pairs) for points in zip(*point_pairs)
    )
    rotation = (
        sum(
            (g - gallery_centroid) * (p - probe_centroid).conjugate()
            for p, g in point_pairs
        )
        or 1
    )
    return rotation / abs(rotation), probe_centroid, gallery_centroid


def compute_match_score(probe_xyt: str | None, gallery_xyt: str | None) -> int:
    """Cluster edge matches by shared minutia pairs; sum the cluster sizes aligned with the largest."""
    edges_by_length, parents = defaultdict(list), {}
    for edge in _build_edges(probe_xyt):
        edges_by_length[int(edge[2])].append(edge)
    edge_matches = [
        ((c, a), (d, b))
        for c, d, gallery_length, angle_c, angle_d in _build_edges(gallery_xyt)
        if c < d
        for length_bin in range(int(gallery_length) - 3, int(gallery_length) + 4)
        for a, b, probe_length, angle_a, angle_b in edges_by_length[length_bin]
        if abs(probe_length - gallery_length) < 3
        and angular_distance(angle_a, angle_c) <= 11
        and angular_distance(angle_b, angle_d) <= 11
    ]

    def find_root(node: tuple) -> tuple:
        while node != (node := parents.get(node, node)):
            pass
        return node

    for edge_match in edge_matches:
        low, high = sorted(map(find_root, edge_match))
        parents[high] = low
    clusters = defaultdict(list)
    for edge_match in edge_matches:
        clusters[find_root(edge_match[0])].append(edge_match)
    if not clusters:
        return 0
    rotation, probe_centroid, gallery_centroid = _estimate_alignment(
        clusters[max(clusters, key=lambda r: (len(clusters[r]), r))]
    )

    def is_aligned(cluster_rotation: complex, source: complex, target: complex) -> bool:
        is_close = abs(
            gallery_centroid + rotation * (source - probe_centroid) - target
        ) <= 10 + 0.1 * abs(source - probe_centroid)
        return is_close and abs(
            cmath.phase(cluster_rotation / rotation)
        ) <= math.radians(15)

    return sum(
        len(cluster)
        for cluster in clusters.values()
        if is_aligned(*_estimate_alignment(cluster))
    )


def find_matching_pairs(history: list[dict]) -> dict[tuple[str, str], int]:
    """Return the best score for each ordered pair of distinct images that scores at least 40."""
    best_scores = {}
    for row in history:
        pair = (row["probe_id"], row["gallery_id"])
        score = row["score"]
        if None not in (*pair, score) and pair[0] != pair[1] and score >= 40:
            best_scores[pair] = max(score, best_scores.get(pair, score))
    return best_scores


def build_adjacency(history: list[dict], image_ids: set[str]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for a, b in find_matching_pairs(history):
        if a in image_ids and b in image_ids:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def get_bfs_levels(start: str, adjacency: dict[str, set[str]]) -> list[set[str]]:
    """Return the reachable image IDs grouped by hop count from ``start``."""
    levels, visited = [{start}], {start}
    while (
        frontier := {neighbour for node in levels[-1] for neighbour in adjacency[node]}
        - visited
    ):
        levels.append(frontier)
        visited |= frontier
    return levels


def area_under_roc(genuine_scores: list[float], impostor_scores: list[float]) -> float:
    u_statistic = sum(
        (g > i) + (g == i) / 2 for g, i in product(genuine_scores, impostor_scores)
    )
    return u_statistic / (len(genuine_scores) * len(impostor_scores))
