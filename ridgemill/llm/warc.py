"""Write web pages to WARC archives with payload deduplication, and read them through an index.

An archive is a folder with the WARC files in ``warc``, their index in ``index``, and the table
``index_parts``. Only files reachable from that table are read, so failed attempts are harmless.
"""

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridgemill.llm import capture_index
from ridgemill.llm.capture_index import BLOCK_LINES, ENTRY, CaptureIndex, capture_prefix
from ridgemill.llm.kernels import warc_records as records
from ridgemill.llm.kernels.chunks import Batches, record_batches, text_chunks
from ridgemill.llm.kernels.files import NewFile, open_file
from ridgemill.llm.steps import SideTable
from ridgemill.llm.text import or_empty
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.sources.folders import Location
from ridgemill.sources.workspace import Workspace, drop_staged, stage

FILE_BYTES = 256 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
NO_URL = "about:blank"

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RANGE_BITS = 22
_CAPTURE_SCHEMA = ENTRY.insert(0, pa.field("prefix", pa.string()))
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else NO_URL


def _build_record(page: dict, date: str, level: int) -> bytes:
    """Build a page's WARC record. Custom fields hold the page id and the response's index key."""
    payload, original = page["text"], page["original"]
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": records.record_id(page["prefix"] + digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": records.HTTP_RESPONSE,
    }
    if original:
        fields |= {
            "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": records.record_id(original["prefix"] + digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Capture": original["prefix"].removesuffix(" "),
        }
    block = records.build_http_headers(len(payload)) + (b"" if original else payload)
    return records.pack_record(fields, block, level)


def _build_file_header(first_record: bytes, date: str, level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: ridgemill\r\nformat: WARC File Format 1.1\r\n"
    return records.pack_record(fields, block, level)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the capture a duplicate page refers to. Groups hashes, not payloads."""
    hashed = pages.withColumn("content", unhex(sha2("text", 256)))
    duplicates = SideTable(
        hashed.where(F.length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("copies"))
        .where("copies > 1")
        .select(
            "content",
            col("last").withField("prefix", _prefix(col("last"))).alias("last"),
        )
    )
    original = when(~col("last.page_id").eqNullSafe(col("page_id")), col("last"))
    joined = duplicates.join_to(hashed, "content", "left", split_by="page_id")
    return joined.select(*pages.columns, original.alias("original"))


def _prefix(page: Column) -> Column:
    return capture_prefix(page["url"], page["page_id"].cast("long"))


class Archive:
    """Reader for an archive written by ``write_archive``.

    Queries return one row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload``. Revisit records are resolved to the payload of the original
    response with a further lookup. Every payload is verified against the digest in its record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        workspace = Workspace(spark, folder)
        self._files = Location.of(spark, workspace.path("warc"))
        parts = workspace.table("index_parts").read()
        self.index = CaptureIndex(Location.of(spark, workspace.path("index")), parts)

    def pages(self, keys: DataFrame) -> DataFrame:
        """Return the captures identified by ``url`` and ``page_id``."""
        return self._fetch(keys, _prefix(struct("url", "page_id")))

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return all captures of each ``url``, including other URLs with the same index key."""
        return self._fetch(urls, capture_index.url_prefix("url"))

    def sites(self, domains: DataFrame) -> DataFrame:
        """Return all captures under each ``domain``."""
        return self._fetch(
            domains, explode(capture_index.domain_prefixes(col("domain")))
        )

    def _fetch(self, keys: DataFrame, prefix: Column) -> DataFrame:
        warc_folder, index = self._files, self.index

        def read_pages(entries: Iterator[tuple]) -> Iterator[tuple]:
            reader = index.reader()
            open_cached = lru_cache(8)(lambda name: open_file(warc_folder, name))

            def read_record(
                file: str, offset: int, length: int
            ) -> tuple[dict, int | None, bytes]:
                fields, block = records.unpack_record(
                    open_cached(file).read_at(length, offset)
                )
                page_id = (
                    int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
                )
                return fields, page_id, block.partition(records.BLANK_LINE)[2]

            @lru_cache(8)
            def resolve_revisit(capture: str, digest: str) -> tuple[int | None, bytes]:
                for fields, page_id, payload in (
                    read_record(*location) for location in reader.find(f"{capture} ")
                ):
                    if fields["WARC-Type"] == "response" and _digest(payload) == digest:
                        return page_id, payload
                raise LookupError(f"the archive lacks the revisited capture {capture}")

            for entry in entries:
                fields, page_id, payload = read_record(*entry)
                record_type, digest = (
                    fields["WARC-Type"],
                    fields["WARC-Payload-Digest"][len("sha1:") :],
                )
                refers_to = None
                if record_type == "revisit":
                    refers_to, payload = resolve_revisit(
                        fields["WARC-Refers-To-Capture"], digest
                    )
                elif _digest(payload) != digest:
                    raise ValueError(
                        f"the payload of the record at {entry} has another digest"
                    )
                yield page_id, fields[
                    "WARC-Target-URI"
                ], record_type, refers_to, digest, payload

        def fetch_partition(batches: Batches) -> Batches:
            entries = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            return record_batches(read_pages(entries), _PAGE_SCHEMA)

        # Set the partition count explicitly, as index entries are far smaller than their records.
        return (
            index.look_up(keys.select(prefix.alias("prefix")))
            .withColumn("stretch", shiftright("offset", _RANGE_BITS))
            .repartition(shuffle_parallelism(keys.sparkSession), "file", "stretch")
            .distinct()
            .sortWithinPartitions("file", "offset")
            .select(ENTRY.names)
            .mapInArrow(fetch_partition, from_arrow_schema(_PAGE_SCHEMA))
        )


def write_archive(
    pages: DataFrame,
    folder: str | None,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
    level: int = 6,
) -> Archive:
    """Write and index one record per row of ``pages`` (page_id, url, html) and return the archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id is stored as a response record and the others as revisit records. Rows tied for that id are
    all responses, and null ids sort lowest. Null html becomes an empty payload, and a null url
    becomes ``about:blank``. Other columns are ignored, and empty input produces an empty archive.
    If ``folder`` is None, a new one is created under the shared folder.
    """
    spark = pages.sparkSession
    workspace = Workspace(spark, folder)
    warc_folder = Location.of(spark, workspace.path("warc"))

    def write_partition(batches: Batches) -> Iterator[tuple]:
        rows = (page for chunk in text_chunks(batches) for page in chunk.to_pylist())
        members = ((page["prefix"], _build_record(page, date, level)) for page in rows)
        for file_index, first in enumerate(members):
            writer, entries = NewFile(warc_folder), []
            writer.write(_build_file_header(first[1], date, level))
            for prefix, member in chain([first], members):
                entries.append((prefix, writer.write(member), len(member)))
                if writer.size >= file_bytes:
                    break
            name = writer.publish(
                f"{TaskContext.get().partitionId()}-{file_index}-{writer.digest}.warc.gz"
            )
            yield from (
                (prefix, name, offset, length) for prefix, offset, length in entries
            )

    payload = or_empty("html").cast("binary").alias("text")
    normalized = pages.select(col("page_id").cast("long"), "url", payload)
    captures = stage(
        _with_originals(normalized, min_revisit_bytes)
        .withColumn("prefix", _prefix(struct("url", "page_id")))
        .mapInArrow(
            lambda b: record_batches(write_partition(b), _CAPTURE_SCHEMA),
            from_arrow_schema(_CAPTURE_SCHEMA),
        )
    )
    index_folder = Location.of(spark, workspace.path("index"))
    workspace.save(
        "index_parts", capture_index.write_index(captures, index_folder, block_lines)
    )
    drop_staged(captures)
    return Archive(spark, workspace.folder)
