"""A small edge-case dataset with nulls, ties, duplicates and extreme values.

All data is synthetic, including the corrupted text and bytes. Values are drawn from small pools
so that keys, timestamps and scores collide often.
"""

import hashlib
import math
import random
import zlib
from datetime import datetime
from itertools import count, islice

from tests import invented
from tests.brute_force import is_sampled, md5
from tests.invented import (
    make_timestamp,
    format_block_map,
    make_zip_archive,
    make_png_file,
    encode_png,
    make_ridge_image,
    make_sidecar,
    format_xyt,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_IDS = ["", " ", "Z", "a", "a ", "é", "ａ", "\U0001f600"]
IMAGE_IDS = EDGE_CASE_IDS + [f"image-{i:02d}" for i in range(40)]
GROUP_NAMES = [
    "probe",
    "gallery",
    "gallery",
    "gallery",
    "audit",
    "Probe",
    "gallery ",
    "",
    "a/b=%",
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    *(datetime(2025, month, 1) for month in (7, 8, 9, 10, 11, 12)),
    datetime(2025, 7, 31, 23, 59, 59, 999999),
    datetime(2025, 10, 31, 23, 59, 59, 999999),
]

EDGE_CASE_POINT_LISTS = [
    None,
    "",
    "\n \t\r\n",
    "10 10 5 50",
    "10 10 355 50\n10 85 3 49\n",
    "10 10 5 50\n010 0010 5 50\n10 10 5 50\n10 10 200 50\n55 70 9 20\n",
    "\t10  10\t5 50 \r\n\r\n40 10 6 19\r\n 22 10 350 9999",
    "10 10 5 50\n-4 10 5 50\n1.5 10 5 50\n10000 1 1 1\n1 2 3\n1 2 3 4 5\n٣ 1 1 1\n30 30 7 80\n",
    "9999 9999 9999 9999\n9990 9960 720 0\n0 0 0 0\n511 511 1 20\n512 500 1 20\n",
    "1 2 3 4 5 6 7 8\n9 9 9 9\n20 20 20 20\r21 21 21 21\n+1 1 1 1\njunk\n",
]

EDGE_CASE_SIDECARS = [
    b"",
    b"Gender: f\r\nClass: w\r\nHistory: old: older: oldest",
    b"Gender:  \tF \nClass: Q\nHistory: x\nMore: ignored\n",
    b"Class: L\nGender: M\nHistory: swapped\n",
    b"Gender M\nClass: L\nHistory: no separator\n",
    b"Gender: M\nClass: \r\nHistory: empty value\n",
    b"Gender: M\nClass: L\n",
    b"\nGender: M\nClass: L\nHistory: blank first line\n",
    b"Gender: M\nClass: T\nHistory: caf\xe9 \xf0\x9f \xff\xfe \xe2\x82\n",
    "Gender: M\n: A\nHistory:  café \n".encode(),
]


def make_edge_case_pngs(rng: random.Random) -> list[bytes | None]:
    valid_png = encode_png(make_ridge_image(rng))
    compressed_zeros = zlib.compress(bytes(17 * 16))
    noise = [[rng.randrange(256) for _ in range(21)] for _ in range(19)]
    sizes = [(1, 1), (1, 30), (7, 40), (8, 8), (9, 9), (33, 47), (70, 23)]
    return [
        None,
        b"",
        b"GIF89a",
        valid_png[:8],
        valid_png[:-1],
        valid_png[:70] + bytes([valid_png[70] ^ 1]) + valid_png[71:],
        valid_png[:8] + invented.make_png_chunk(b"IEND"),
        valid_png + b"bytes after the end",
        valid_png,
        valid_png,
        make_png_file(16, 16, compressed_zeros),
        make_png_file(16, 16, compressed_zeros, colour=2),
        make_png_file(16, 16, compressed_zeros, depth=16),
        make_png_file(16, 16, compressed_zeros, interlace=1),
        make_png_file(16, 17, compressed_zeros),
        make_png_file(2**32 - 1, 2**32 - 1, compressed_zeros),
        make_png_file(0, 0, zlib.compress(b"")),
        make_png_file(16, 16, b"not deflated"),
        make_png_file(16, 16, zlib.compress(b"\x07" * 17 * 16)),
        encode_png(noise),
        *(encode_png(make_ridge_image(rng, width, height)) for width, height in sizes),
    ]


def _find_sampled_keys(group_name: str, fraction: float, keys, limit: int) -> list:
    return list(
        islice((key for key in keys if is_sampled(group_name, key, fraction)), limit)
    )


def _make_block_map(rng: random.Random, min_value: int, max_value: int) -> str | None:
    values = [rng.randint(min_value, max_value) for _ in range(256)]
    text = format_block_map(values, len(str(max_value)))
    edge_cases = [
        None,
        "",
        text[:200],
        text + "0\n",
        format_block_map([max_value + 1, *values[1:]]),
        format_block_map([min_value - 1, *values[1:]]),
        *(
            f"{token} {format_block_map(values[1:])}"
            for token in ("x", "1.0", "-", "1-1", "9" * 20, "01")
        ),
        "\t" + text.replace("\n", " \r\n").rstrip(),
        format_block_map([max_value] * 256),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.3 else text


def _make_templates(rng: random.Random) -> list[dict]:
    template_ids = [f"t{suffix}" for suffix in EDGE_CASE_IDS] + [
        f"template-{i:02d}" for i in range(50)
    ]
    template_ids += _find_sampled_keys("probe", 0.001, (f"p{i}" for i in count()), 3)
    template_ids += _find_sampled_keys("gallery", 0.01, (f"g{i}" for i in count()), 6)
    fingers = [invented.make_minutiae(rng, 30, 230) for _ in range(8)]
    xyt_texts = [
        *EDGE_CASE_POINT_LISTS,
        format_xyt(invented.make_minutiae(rng, 120)),
        *[format_xyt(fingers[0])] * 3,
    ]
    rows = []
    for i, template_id in enumerate(template_ids):
        image_index = rng.randrange(len(IMAGE_IDS))
        points = invented.make_impression(rng, fingers[image_index % len(fingers)])
        min_text = "".join(f"{x},{y}:{rng.choice('EB')}\n" for x, y, _, _ in points)
        edge_case_min_text = " 1,2:E\r\n01,02:E\n1,2:B\n1,2:e\n1, 2:E\n9999,32:B\n10000,1:E\n5,5:E\r6,6:E"
        rows.append(
            {
                "template_id": template_id,
                "image_id": (
                    IMAGE_IDS[image_index] if rng.random() < 0.9 else "not stored"
                ),
                "brw": rng.choice([None, b"", rng.randbytes(70)]),
                "dm": _make_block_map(rng, -1, 15),
                **{name: _make_block_map(rng, 0, 1) for name in ("hcm", "lcm", "lfm")},
                "min_text": rng.choice(
                    [None, "", edge_case_min_text, min_text, min_text]
                ),
                "qm": _make_block_map(rng, 0, 4),
                "xyt": xyt_texts[i] if i < len(xyt_texts) else format_xyt(points),
                "extracted_at": rng.choice(TIMESTAMPS),
            }
        )
    return rows


def _make_images(rng: random.Random) -> list[tuple]:
    pngs = make_edge_case_pngs(rng)
    pngs += [encode_png(make_ridge_image(rng)) for _ in IMAGE_IDS[len(pngs) :]]
    return [
        (
            image_id,
            rng.choice(["M", "F", " f ", "", "X", "M\t", None]),
            rng.choice(["A", "L", "R", "T", "W", "w", " L ", "", "LW", "all", None]),
            rng.choice([None, "", " padded\t", 'quo"te\\\n\0', "\U0001f600 é"]),
            png,
            rng.choice(TIMESTAMPS),
        )
        for image_id, png in zip(IMAGE_IDS, pngs)
    ]


def _make_delivery(
    rng: random.Random, stored_picture: bytes
) -> tuple[list[tuple], list[tuple]]:
    """Build manifest lines and scan files. Either may be missing a record's PNG or sidecar."""
    files = {
        "/in/v.1/cards/UPPER.PNG": stored_picture,
        "/in/v.1/cards/with blank.png": b"",
        "/in/v.1/cards/notes.md": b"third file",
        "/in/v.1/cards/line.png\n": stored_picture,
    }
    lines = ["", "   ", "x", f"{md5(b'')}  cards/with blank.png", "cards/notes.md", "/"]
    for i, sidecar in enumerate(EDGE_CASE_SIDECARS + [make_sidecar()] * 30):
        stem = f"cards/{rng.choice(['box.1', 'bôx'])}/c{i}"
        png = rng.choice([stored_picture, rng.randbytes(9), b""])
        for name, content in rng.sample(
            [(f"{stem}.png", png), (f"{stem}.txt", sidecar)], 2
        ):
            if sidecar != make_sidecar() or rng.random() < 0.85:
                files[f"/in/v.1/{name}"] = content
            digest = md5(content)
            line_variants = [
                f"{digest}  {name}",
                f" {digest.upper()} also {name}  ",
                f"{'0' * 32}  /{name.replace('/', '//')}/",
                f"{digest}0  {name}",
                name,
            ]
            lines += rng.sample(
                line_variants,
                rng.choice([1, 2] if sidecar != make_sidecar() else [0, 1, 1, 1, 2]),
            )
    manifest_paths = ["/in/v.1/cards/checksums.lst", "/in/v.1/more/other.lst"]
    return (
        [
            (rng.choice(manifest_paths), line_number, line)
            for line_number, line in enumerate(lines, 1)
        ],
        [(path, rng.choice(TIMESTAMPS), content) for path, content in files.items()],
    )


def _make_archives(rng: random.Random) -> list[tuple]:
    png = encode_png(make_ridge_image(rng))
    manifest = f"{md5(png)}  cards/a.png\n{md5(make_sidecar())}  cards/a.txt\n".encode()
    valid_zip = make_zip_archive(
        ("cards/", b""),
        ("cards/checksums.lst", manifest),
        ("cards/a.png", b"replaced by the next entry"),
        ("cards/a.png", png),
        ("cards/a.txt", make_sidecar()),
        ("cards/empty", b""),
    )
    path_traversal_zip = make_zip_archive(
        ("../up", b"1"), ("/abs", b"2"), ("a", b"3"), ("a/b", b"4"), ("é\\..", b"5")
    )
    archives = {
        "good.zip": valid_zip,
        "../escaping.zip": path_traversal_zip,
        "cut.zip": valid_zip[:-30],
        "flipped.zip": valid_zip.replace(b"Gender", b"gender"),
        "folders only.zip": make_zip_archive(("cards/", b"")),
    }
    return [
        *(
            (name, hashlib.sha512(data).hexdigest(), data)
            for name, data in archives.items()
        ),
        ("upper.zip", hashlib.sha512(valid_zip).hexdigest().upper(), valid_zip),
        ("unsigned.zip", None, valid_zip),
        ("wrong.zip", "0" * 128, valid_zip),
    ]


def _make_group_members(rng: random.Random, templates: list[dict]) -> list[tuple]:
    memberships = [
        (template, group_name)
        for template in templates[:14]
        for group_name in ("probe", "gallery")
    ]
    candidates = [*templates, {"template_id": "not stored", "xyt": "1 1 1 1\n"}]
    memberships += [
        (rng.choice(candidates), rng.choice(GROUP_NAMES)) for _ in range(150)
    ]
    memberships += [(candidates[-1], "probe"), (templates[12], "audit")]
    rows = []
    for i, (template, group_name) in enumerate(memberships):
        template_copy = {
            "template_id": rng.choice([template["template_id"], None]),
            "xyt": rng.choice([template["xyt"], template["xyt"], None, ""]),
            "image": rng.choice(
                [None, {"image_id": "a", "gender": " f", "history": ""}]
            ),
        }
        template_copy = rng.choice([template_copy, template_copy, None])
        rows.append(
            (
                f"m{i}",
                template["template_id"],
                group_name,
                template_copy,
                rng.choice(TIMESTAMPS),
            )
        )
    return rows


def _make_puts(rng: random.Random) -> list[tuple]:
    qualifiers = [
        "gender",
        "class",
        "Class",
        "HISTORY",
        "png",
        "PNG",
        "png ",
        "hİstory",
        "",
        None,
    ]
    values = [
        None,
        b"",
        b"W",
        b" f",
        b"caf\xe9",
        encode_png(make_ridge_image(rng, 24, 24)),
    ]
    rows = []
    for put_id in [-(2**63), -1, 2**63 - 1, *range(2**60, 2**60 + 20), *range(110)]:
        cells = [
            (rng.choice(qualifiers), rng.choice(values))
            for _ in range(rng.randrange(5))
        ]
        image_id = rng.choice(["a", "new", rng.choice(IMAGE_IDS), f"new-{put_id}"])
        rows.append(
            (
                put_id,
                image_id,
                rng.choice(TIMESTAMPS),
                cells if rng.random() < 0.9 else None,
            )
        )
    return rows + rng.sample(rows, 15)


def _random_image_id(rng: random.Random) -> str | None:
    return rng.choice([*IMAGE_IDS, None, "not stored"])


def _random_score(rng: random.Random) -> int | None:
    edge_cases = [None, INT_MIN, INT_MAX, -1, 40, 40, 41, 60, 61, 120, 121]
    return rng.choice(edge_cases if rng.random() < 0.13 else [0, 5, 5, 10, 30, 39])


def _make_score_history(rng: random.Random) -> list[tuple]:
    return [
        (
            f"s{i}",
            rng.choice([-1, 1, 2, 3, 99]),
            "a" if i % 3 == 0 else _random_image_id(rng),
            _random_image_id(rng),
            _random_score(rng),
            rng.choice(TIMESTAMPS),
        )
        for i in range(700)
    ]


def _make_score_cells(rng: random.Random) -> list[tuple]:
    def make_cell(value: str | int | None) -> bytes | None:
        if value is None or rng.random() < 0.08:
            return rng.choice(
                [None, b"", b"\xff\xfe", b"\xed\xa0\x80", b"\0\0\0\0\x01"]
            )
        return (
            value.encode() if isinstance(value, str) else value.to_bytes(4, signed=True)
        )

    return [
        (
            i.to_bytes(2),
            make_cell(rng.choice(["a", _random_image_id(rng)])),
            make_cell(_random_image_id(rng)),
            make_cell(_random_score(rng)),
            rng.choice(TIMESTAMPS),
        )
        for i in range(300)
    ]


def _make_requests(rng: random.Random, templates: list[dict]) -> list[tuple]:
    template_ids = [template["template_id"] for template in templates] + [
        None,
        "not stored",
    ] * 2
    rows = [
        (
            i,
            rng.choice([None, 0, 7]),
            make_timestamp(
                minutes=rng.randint(-20, 20) * 2.5,
                microseconds=rng.choice([-1, 0, 0, 0, 1]),
            ),
            rng.choice(template_ids),
            rng.choice(
                [
                    template_ids[12],
                    rng.choice(template_ids[-6:]),
                    rng.choice(template_ids),
                ]
            ),
        )
        for i in range(150)
    ]
    rows += [
        (-i, 7, make_timestamp(), template_id, template_id)
        for i, template_id in enumerate(template_ids[:14], 1)
    ]
    return rows + rng.sample(rows, 20)


def _make_embeddings(rng: random.Random) -> list[tuple]:
    ids = {
        *_find_sampled_keys("probe", 0.01, count(-300), 6),
        *_find_sampled_keys("gallery", 0.1, count(-300), 30),
    }
    rows = []
    for i, vec_id in enumerate(sorted(ids)):
        vector = [rng.uniform(-1, 1) for _ in range(64)]
        edge_cases = [
            None,
            [],
            vector[1:],
            *([invalid, *vector[1:]] for invalid in (None, math.nan, -math.inf)),
        ]
        rows.append((vec_id, edge_cases[i] if i < len(edge_cases) else vector, None))
    return rows


def make_long_text_tables() -> dict[str, list]:
    """Build two templates with 4,000 minutiae, each in both groups. One ends in a malformed line."""
    rng = random.Random(2)
    points = [
        tuple(rng.randrange(upper_bound) for upper_bound in (9999, 9999, 360, 100))
        for _ in range(4000)
    ]
    min_text = "".join(f"{x},{y}:E\n" for x, y, _, _ in points)
    xyt_by_id = {
        "sound": format_xyt(points),
        "spoilt": format_xyt(points[::-1]) + "junk",
    }
    common_fields = {
        "image_id": "a",
        "min_text": min_text,
        "extracted_at": make_timestamp(),
    }
    return {
        "templates": [
            {"template_id": key, "xyt": xyt, **common_fields}
            for key, xyt in xyt_by_id.items()
        ],
        "group_members": [
            (key + name, key, name, None, make_timestamp())
            for key in xyt_by_id
            for name in ("probe", "gallery")
        ],
    }


def make_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    images = _make_images(rng)
    templates = _make_templates(rng)
    manifest_lines, scan_files = _make_delivery(rng, stored_picture=images[-1][4])
    run_groups = [
        ("probe", "gallery"),
        ("audit", "audit"),
        ("nobody", "gallery"),
        ("", "gallery "),
    ]
    return {
        "delivery_archives": _make_archives(rng),
        "manifest_lines": manifest_lines,
        "scan_files": scan_files,
        "images": images,
        "templates": templates,
        "group_members": _make_group_members(rng, templates),
        "image_puts": _make_puts(rng),
        "score_history": _make_score_history(rng),
        "score_cells": _make_score_cells(rng),
        "verify_requests": _make_requests(rng, templates),
        "finger_labels": [
            (image_id, i % 8 - 1, rng.choice([i % 4] * 9 + [2**40]))
            for i, image_id in enumerate([*IMAGE_IDS, "not stored"])
            if image_id == "a" or rng.random() < 0.7
        ],
        "match_runs": [
            (run_id, make_timestamp(days=run_id % 2), *names)
            for run_id, names in enumerate(run_groups, 1)
        ],
        "embeddings": _make_embeddings(rng),
    }
