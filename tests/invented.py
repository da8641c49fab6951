"""Synthetic images, fingerprints and archives for tests. No real biometric data is used."""

import cmath
import io
import math
import random
import struct
import warnings
import zipfile
import zlib
from datetime import datetime, timedelta

from tests import brute_force

START_TIME = datetime(2025, 7, 1)

GreyImage = list[list[int]]
Points = list[tuple[int, int, int, int]]


def make_timestamp(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def make_png_chunk(chunk_type: bytes, body: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def make_png_file(
    width: int, height: int, compressed: bytes, depth=8, colour=0, interlace=0
) -> bytes:
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace)
    chunks = [
        make_png_chunk(b"IHDR", header),
        make_png_chunk(b"tEXt", b"Comment\0made up"),
        make_png_chunk(b"IDAT", compressed[:9]),
        make_png_chunk(b"IDAT", compressed[9:]),
        make_png_chunk(b"IEND"),
    ]
    return brute_force.PNG_SIGNATURE + b"".join(chunks)


def encode_png(image: GreyImage) -> bytes:
    """Encode a greyscale image as a PNG, cycling through all five scanline filters."""
    raw = bytearray()
    for y, row in enumerate(image):
        filter_type = (y + len(row)) % 5
        raw.append(filter_type)
        raw += bytes(
            (v - brute_force.predict_pixel(filter_type, image, x, y)) % 256
            for x, v in enumerate(row)
        )
    return make_png_file(len(image[0]), len(image), zlib.compress(raw))


def make_ridge_image(
    rng: random.Random, width: int = 48, height: int = 48, breaks: int = 3
) -> GreyImage:
    """Generate a noisy ridge pattern with a few ridge endings or bifurcations."""
    wave_vector = cmath.rect(0.9, rng.uniform(0, math.pi))
    singularities = [
        complex(rng.uniform(0, width), rng.uniform(0, height)) for _ in range(breaks)
    ]

    def compute_intensity(point: complex) -> int:
        phase = (point * wave_vector).real + sum(
            cmath.phase(point - singularity) for singularity in singularities
        )
        return int(128 + 90 * math.cos(phase)) + rng.randint(-20, 20)

    return [
        [compute_intensity(complex(x, y)) for x in range(width)] for y in range(height)
    ]


def make_minutiae(
    rng: random.Random, count: int = 45, region_size: int = 330
) -> Points:
    def sample_coordinate() -> int:
        return 256 - region_size // 2 + rng.randrange(region_size)

    return [
        (
            sample_coordinate(),
            sample_coordinate(),
            rng.randrange(360),
            rng.randrange(100),
        )
        for _ in range(count)
    ]


def rotate_and_translate(
    points: Points, degrees: int, translation: complex = 0j
) -> Points:
    """Rotate the points about the centre of the scan area, then translate them."""
    centre = complex(256, 256)
    rotation = cmath.rect(1, math.radians(degrees))
    positions = [
        (complex(x, y) - centre) * rotation + centre + translation
        for x, y, _, _ in points
    ]
    return [
        (round(position.real), round(position.imag), (theta + degrees) % 360, quality)
        for position, (_, _, theta, quality) in zip(positions, points)
    ]


def make_impression(rng: random.Random, points: Points) -> Points:
    """Simulate an impression: slightly rotate, translate and jitter the minutiae, dropping a few."""
    translation = complex(rng.randint(-9, 9), rng.randint(-9, 9))
    return [
        (
            x + rng.randint(-1, 1),
            y + rng.randint(-1, 1),
            (theta + rng.randint(-2, 2)) % 360,
            quality,
        )
        for x, y, theta, quality in rotate_and_translate(
            points, rng.randint(-12, 12), translation
        )
        if rng.random() < 0.93
    ]


def format_xyt(points: Points) -> str:
    return "".join("%d %d %d %d\n" % point for point in points)


def make_direction_map(rng: random.Random, pattern_class: str) -> list[int]:
    """Generate smooth ridge flow around a class's cores and deltas, slightly translated and rotated."""
    cores, deltas = {
        "A": ([], []),
        "L": ([7 + 6j], [12 + 12j]),
        "R": ([9 + 6j], [4 + 12j]),
        "T": ([8 + 6j], [8 + 11j]),
        "W": ([8 + 6j, 8 + 9j], [3 + 13j, 13 + 13j]),
    }[pattern_class]
    translation = complex(rng.gauss(0, 1), rng.gauss(0, 1))
    rotation = rng.gauss(0, 0.3)

    def compute_direction(block: complex) -> int:
        angle = rotation + sum(cmath.phase(block - core) for core in cores)
        angle -= sum(cmath.phase(block - delta) for delta in deltas)
        return round(angle * 8 / math.pi + rng.gauss(0, 0.3)) % 16

    return [
        compute_direction(complex(x, y) + translation)
        for y in range(16)
        for x in range(16)
    ]


def make_classified_prints(count: int) -> dict[str, list[dict]]:
    """Generate images and templates. Every tenth image is unlabelled, and some are mislabelled."""
    rng, images, templates = random.Random(1), [], []
    for i in range(count):
        true_class = rng.choice("ALRTW")
        label = rng.choice("ALRTW") if rng.random() < 0.15 else true_class
        image = {"image_id": f"{true_class}{i}"}
        images.append(
            image
            | {"pattern_class": label if i % 10 else None, "loaded_at": START_TIME}
        )
        dm = format_block_map(make_direction_map(rng, true_class))
        templates.append(
            image | {"template_id": f"t{i}", "dm": dm, "extracted_at": START_TIME}
        )
    return {"images": images, "templates": templates}


def format_block_map(values: list[int], width: int = 1) -> str:
    rows = (values[start : start + 16] for start in range(0, len(values), 16))
    return "".join(
        " ".join(f"{value:{width}d}" for value in row) + "\n" for row in rows
    )


def make_sidecar(
    gender: str = "M", pattern_class: str = "W", history: str = "card 1"
) -> bytes:
    return f"Gender: {gender}\nClass: {pattern_class}\nHistory: {history}\n".encode()


def make_zip_archive(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for path, content in members:
            archive.writestr(zipfile.ZipInfo(path), content)
    return buffer.getvalue()
