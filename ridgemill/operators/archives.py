"""Verify and extract ZIP archives, each within the task that reads it."""

import hashlib
import io
import posixpath
import re
import shutil
import zipfile
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    isnull,
    lit,
    lower,
    sha2,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ridgemill.sources.folders import Location

# Names that allow path traversal, or that a file system may reject, are stored here by hash.
RENAMED_DIR = "_renamed"
_SAFE_NAME_PATTERN = re.compile(rf"(?!(\.|\.\.|{RENAMED_DIR})$)[^/\\\x00-\x1f]+")
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 768

# An extracted file's location: its archive's folder and its path relative to that folder.
LOCATION_COLUMNS = ("parcel_folder", "stored_as")
_MEMBER_FIELDS = {
    "member_path": pa.string(),
    "size_bytes": pa.int64(),
    "member_md5": pa.string(),
}
_MEMBER_LIST_TYPE = pa.list_(
    pa.struct(_MEMBER_FIELDS | dict.fromkeys(LOCATION_COLUMNS, pa.string()))
)


def _is_safe_name(name: str) -> bool:
    return (
        bool(_SAFE_NAME_PATTERN.fullmatch(name))
        and len(name.encode()) <= _MAX_NAME_BYTES
    )


def _hashed_path(name: str) -> str:
    return f"{RENAMED_DIR}/{hashlib.sha256(name.encode()).hexdigest()}"


def archive_folder(archive_name: str) -> str:
    return archive_name if _is_safe_name(archive_name) else _hashed_path(archive_name)


def resolve_member_paths(paths: list[str]) -> list[str]:
    """Return each member's relative output path, preventing collisions and path traversal."""
    folders = {
        name
        for path in paths
        for name in accumulate(path.split("/")[:-1], posixpath.join)
    }

    def is_safe(path: str) -> bool:
        has_safe_parts = all(map(_is_safe_name, path.split("/")))
        return (
            has_safe_parts
            and path not in folders
            and len(path.encode()) <= _MAX_PATH_BYTES
        )

    return [path if is_safe(path) else _hashed_path(path) for path in paths]


def _read_member_metadata(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    with archive.open(entry) as content:
        digest = hashlib.file_digest(content, "md5").hexdigest()
        return {
            "member_path": entry.filename,
            "size_bytes": content.tell(),
            "member_md5": digest,
        }


def _unpack_archive(
    data: bytes, filesystem: fs.FileSystem, root: str, folder: str
) -> list[dict] | None:
    """Extract an archive and return its file metadata. Write nothing if any entry is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        entries = [
            (entry, _read_member_metadata(archive, entry))
            for entry in archive.infolist()
        ]
    except Exception:
        # A corrupt archive can raise almost any exception. Write errors below still fail the task.
        return None
    members = {
        entry.filename: metadata for entry, metadata in entries if not entry.is_dir()
    }
    targets = resolve_member_paths(list(members))
    for parent in set(map(posixpath.dirname, targets)):
        filesystem.create_dir(f"{root}{folder}/{parent}".rstrip("/"))
    for (path, metadata), target in zip(members.items(), targets):
        with filesystem.open_output_stream(f"{root}{folder}/{target}", None) as output:
            with archive.open(path) as content:
                shutil.copyfileobj(content, output)
        metadata.update(zip(LOCATION_COLUMNS, (folder, target)))
    return list(members.values())


def unpack(archives: DataFrame, destination: Location) -> DataFrame:
    """Extract archives with valid checksums. Return one row per extracted file or rejected archive.

    Files are written lazily, when the result is computed. A retried task rewrites the same files.
    """

    @arrow_udf(from_arrow_type(_MEMBER_LIST_TYPE))
    def unpack_batch(names: pa.Array, contents: pa.Array) -> pa.Array:
        filesystem, root = destination.open()
        folders = (
            f"{destination.path}/{archive_folder(name)}" for name in names.to_pylist()
        )
        unpacked = [
            (
                _unpack_archive(data.as_py(), filesystem, root, folder)
                if data.is_valid
                else None
            )
            for data, folder in zip(contents, folders)
        ]
        return pa.array(unpacked, _MEMBER_LIST_TYPE)

    rejection_reason = when(col("expected_sha512").isNull(), "unsigned").when(
        lower("expected_sha512") != sha2("archive_bytes", 512), "bad_checksum"
    )
    verified_bytes = when(col("refusal").isNull(), col("archive_bytes"))
    extracted = archives.withColumn("refusal", rejection_reason).withColumn(
        "members", unpack_batch.asNondeterministic()("archive_name", verified_bytes)
    )
    status = coalesce("refusal", when(isnull("members"), "unreadable"), lit("ok"))
    return (
        extracted.where(isnull("members") | (size("members") > 0))
        .select("archive_name", status.alias("status"), inline_outer("members"))
        .fillna({"member_path": ""})
        .select(
            "archive_name",
            "member_path",
            "status",
            "size_bytes",
            "member_md5",
            *LOCATION_COLUMNS,
        )
    )
