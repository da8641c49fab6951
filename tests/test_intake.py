"""Tests that ingestion is consistent across archives, folders and tables."""

import hashlib
import io
import zipfile
from functools import partial
from pathlib import Path

import pytest

from ridgemill.functions.metadata import SIDECAR_FIELDS
from ridgemill.plans import intake, intake_sql
from ridgemill.plans.workflow import run_all_stages
from tests.brute_force import md5
from tests.invented import make_zip_archive, make_sidecar
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    run_sql,
    read_output_table,
    write_tables,
)


def _extract_archive(archive: dict) -> tuple[str, dict[str, bytes]]:
    data = archive["archive_bytes"]
    expected_checksum = archive["expected_sha512"]
    if expected_checksum is None:
        return "unsigned", {}
    if expected_checksum.lower() != hashlib.sha512(data).hexdigest():
        return "bad_checksum", {}
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(data))
        return "ok", {
            e.filename: zip_file.read(e) for e in zip_file.infolist() if not e.is_dir()
        }
    except zipfile.BadZipFile:
        return "unreadable", {}


def _make_archive_with_checksum(name: str, *members: tuple[str, bytes]) -> tuple:
    data = make_zip_archive(*members)
    return name, hashlib.sha512(data).hexdigest(), data


def test_valid_archives_are_extracted_once_into_their_own_directories(
    spark, data_dir, tmp_path
):
    expected, contents = [], []
    for archive in read_input_rows(data_dir, "delivery_archives"):
        name, (status, members) = archive["archive_name"], _extract_archive(archive)
        expected += [
            (name, path, status, len(data), md5(data)) for path, data in members.items()
        ]
        expected += [] if status == "ok" else [(name, "", status, None, None)]
        contents += members.values()

    out_dir = tmp_path / "out"
    assert_same_rows(intake.unpack_archives(spark, data_dir, str(out_dir)), expected)
    extracted_mtimes = get_file_mtimes(out_dir / "intake")
    assert sorted(path.read_bytes() for path in extracted_mtimes) == sorted(contents)
    assert all(path.parent != out_dir / "intake" for path in extracted_mtimes)
    assert get_file_mtimes(tmp_path) == extracted_mtimes | get_file_mtimes(
        out_dir / "unpacked_files"
    )

    assert_same_rows(intake.unpack_archives(spark, data_dir, str(out_dir)), expected)
    assert get_file_mtimes(out_dir / "intake") == extracted_mtimes


def test_manifests_only_load_files_from_their_own_archive(spark, tmp_path, out_dir):
    record = [
        ("cards/a.png", b"picture"),
        ("cards/a.txt", make_sidecar("F", "L", "first")),
    ]
    # Synthetic malicious manifest that attempts path traversal.
    traversal_manifest = b"../one.zip/cards/b.png\n../one.zip/cards/b.txt\n"
    unlisted = [("cards/b.png", b"unlisted"), ("cards/b.txt", make_sidecar())]
    archives = [
        _make_archive_with_checksum(
            "one.zip",
            ("cards/x.lst", b"0 cards/a.png\r\n0 cards/a.txt"),
            *record,
            *unlisted,
        ),
        _make_archive_with_checksum(
            "two.zip", ("cards/x.lst", traversal_manifest + b"cards/a.png\n"), *record
        ),
    ]
    data_dir = write_tables(tmp_path, delivery_archives=archives)

    loaded_df = intake.load_archives(spark, data_dir, out_dir).drop("image_id")
    path = f"{out_dir}/intake/one.zip/cards/a.png"
    assert_same_rows(loaded_df, [(path, "F", "L", "first", md5(b"picture"))])
    expected_rejects = [(f"{out_dir}/intake/two.zip/cards/a", "sidecar_not_listed")]
    for line in traversal_manifest.decode().split():
        expected_rejects.append((f"{out_dir}/intake/two.zip/{line}", "outside_parcel"))
    assert_same_rows(
        read_output_table(spark, out_dir, "load_rejects"), expected_rejects
    )


def test_archive_with_slash_in_name_loads_or_rejects_every_listed_file(
    spark, tmp_path, out_dir
):
    members = [("cards/a.png", b"picture"), ("cards/a.txt", make_sidecar())]
    members += [("cards/x.lst", b"cards/a.png\ncards/a.txt\n\ncards/a.doc")]
    members += [("top.lst", b"cards/a.png"), ("../escaping.lst", b"cards/a.png")]
    data_dir = write_tables(
        tmp_path,
        delivery_archives=[_make_archive_with_checksum("2025/two.zip", *members)],
    )
    loaded_df = intake.load_archives(spark, data_dir, out_dir)
    assert_same_rows(loaded_df.select("png_md5"), [(md5(b"picture"),)])
    reasons_df = read_output_table(spark, out_dir, "load_rejects").select("reason")
    assert_same_rows(reasons_df, zip(["no_record", "outside_parcel", "unsafe_list"]))


def test_catalog_includes_empty_and_hidden_files(spark, tmp_path, out_dir):
    files = {
        "cards/_a.png": b"one",
        "cards/.b.png": b"two",
        "cards/c.txt": b"",
        "_box/d": b"four",
    }
    manifest_text = "".join(f"{md5(data)}  {name}\n" for name, data in files.items())
    for name, data in (files | {"cards/sums.lst": manifest_text.encode()}).items():
        (tmp_path / "v" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "v" / name).write_bytes(data)
    assert intake.catalog_folder(spark, str(tmp_path / "v"), out_dir).count() == 5
    assert_same_rows(
        intake.manifest_integrity(spark, out_dir).select("status"), [("ok",)] * 4
    )


def test_load_preserves_image_bytes_and_writes_rejects(spark, awkward_dir, out_dir):
    intake.load_images(spark, awkward_dir, out_dir)
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_input_rows(awkward_dir, "scan_files")
    }
    paths = run_sql(awkward_dir, intake_sql.LOAD_IMAGES)["png_path"].to_pylist()
    images_df = read_output_table(spark, out_dir, "images").select("png_path", "png")
    assert_same_rows(images_df, [(path, files[path]) for path in paths])
    expected_rejects = run_sql(awkward_dir, intake_sql.LOAD_REJECTS)
    assert_same_rows(
        read_output_table(spark, out_dir, "load_rejects"), expected_rejects
    )


def test_strict_load_raises_and_writes_only_rejects(spark, awkward_dir, out_dir):
    with pytest.raises(ValueError, match="load_rejects"):
        intake.load_images(spark, awkward_dir, out_dir, strict=True)
    assert get_file_mtimes(out_dir) == get_file_mtimes(f"{out_dir}/load_rejects") != {}


def test_load_filters_by_manifest(spark, awkward_dir, tmp_path):
    manifest_path = "/in/v.1/more/other.lst"
    lines = [
        r
        for r in read_input_rows(awkward_dir, "manifest_lines")
        if r["manifest_path"] == manifest_path
    ]
    filtered_dir = write_tables(
        tmp_path,
        manifest_lines=lines,
        scan_files=read_input_rows(awkward_dir, "scan_files"),
    )
    expected = run_sql(filtered_dir, intake_sql.LOAD_IMAGES)
    assert len(expected)
    assert_same_rows(
        intake.load_images(spark, awkward_dir, manifest=manifest_path), expected
    )


def _write_delivery_volume(volume: Path) -> tuple[Path, list[tuple]]:
    """Write a delivery volume and return its checksum manifest path and expected image rows."""
    files = {
        "cards/box.1/a.png": b"first",
        "cards/box.1/a.txt": make_sidecar("M", "W", "first"),
        "cards/b+%20.png": b"second",
        "cards/b+%20.txt": make_sidecar("F", "A", "second"),
        "cards/lonely.png": b"third",
        "cards/short.png": b"fourth",
        "cards/short.txt": b"Gender: M\n",
    }
    manifest_lines = [f"{md5(data)}  {name}" for name, data in reversed(files.items())]
    files["cards/sums.lst"] = "\n".join(
        [*manifest_lines, "", "cards//lonely.txt "]
    ).encode()
    for name, data in files.items():
        (volume / name).parent.mkdir(parents=True, exist_ok=True)
        (volume / name).write_bytes(data)
    return volume / "cards/sums.lst", [
        (f"{volume}/cards/box.1/a.png", "M", "W", "first", md5(b"first")),
        (f"{volume}/cards/b+%20.png", "F", "A", "second", md5(b"second")),
    ]


@pytest.mark.parametrize(
    "job", [intake.load_folder, partial(run_all_stages, stage="load")]
)
def test_folder_loads_from_manifest_path(spark, tmp_path, out_dir, job):
    volume = tmp_path / "volume 1"
    manifest_path, expected = _write_delivery_volume(volume)
    loaded_df = job(spark, str(manifest_path), out_dir)
    assert_same_rows(loaded_df.select("png_path", *SIDECAR_FIELDS, "png_md5"), expected)
    assert dict(read_output_table(spark, out_dir, "load_rejects").collect()) == {
        f"{volume}/cards/lonely": "sidecar_missing",
        f"{volume}/cards/short": "bad_sidecar",
    }


def test_catalog_output_can_be_used_as_intake_tables(spark, tmp_path, out_dir):
    _, expected = _write_delivery_volume(tmp_path / "volume 1")
    assert (
        intake.catalog_folder(spark, str(tmp_path / "volume 1"), out_dir).count() == 8
    )
    assert_same_rows(intake.load_images(spark, out_dir).drop("image_id"), expected)
    status_counts_df = (
        intake.manifest_integrity(spark, out_dir).groupBy("status").count()
    )
    assert_same_rows(status_counts_df, [("ok", 7), ("missing", 1)])


def test_late_file_load_is_idempotent(spark, awkward_dir, out_dir):
    first_result = intake.load_late_files(
        spark, awkward_dir, out_dir, ["2025-10-01"]
    ).toArrow()
    assert set(first_result["load_round"].to_pylist()) == {1, 2}
    mtimes_before = get_file_mtimes(f"{out_dir}/images")
    assert_same_rows(
        intake.load_late_files(spark, awkward_dir, out_dir, ["2025-10-01"]),
        first_result,
    )
    assert mtimes_before.items() <= get_file_mtimes(f"{out_dir}/images").items()
