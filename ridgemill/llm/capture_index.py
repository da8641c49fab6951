"""A two-level index from URLs to web archive records.

The lower level stores each capture as a line ``key page_id file offset length``, sorted by key and
compressed in blocks. The upper level is a sparse index holding the first line of each block. The
index is range-partitioned by key, and each part has its own sparse index, so a task loads only the
parts it queries. A lookup binary-searches the sparse index, reads one block by byte range, and
binary-searches that block.

Keys reverse the URL's host, as in ``com,example,blog)/post``, so a site's pages sort together.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    explode,
    get,
    left,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

from ridgemill.llm.kernels.chunks import Batches, record_batches
from ridgemill.llm.kernels.files import NewFile, open_file
from ridgemill.llm.text import bind_once, or_empty
from ridgemill.sources.folders import Location

BLOCK_LINES = 512
NO_ID = "-"
ENTRY = pa.schema({"file": pa.string(), "offset": pa.int64(), "length": pa.int64()})

# Skips the scheme and user info, then captures the host, the port, and the path with its query.
_URL_PATTERN = r"\A\s*+(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:\d*)?([/?][^#]*)?(?:#|\z)"
_MAX_KEY_LENGTH = 1024
_BLOCK_CACHE_SIZE = 64


def _reverse_host(host: Column) -> Column:
    canonical_host = regexp_replace(lower(host), r"\Awww\d*\.|\.\z", "")
    return array_join(reverse(split(canonical_host, r"\.")), ",")


def url_key(url: Column | str) -> Column:
    """Build the canonical sort key for a URL.

    Drops the scheme, user info, www prefix, default port and fragment, and sorts query parameters.
    Spaces and control characters become ``%20``. Overlong keys are truncated and get a hash suffix.
    """
    host, port, path_and_query = (
        regexp_extract(or_empty(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    path, query = (get(split(path_and_query, r"\?", 2), i) for i in (0, 1))
    sorted_query = array_join(sort_array(split(nullif(query, lit("")), "&")), "&")
    authority = concat(
        _reverse_host(host), regexp_replace(port, r"\A:(80|443|)\z", ""), lit(")")
    )
    key = concat_ws(
        "?", concat(authority, when(path == "", "/").otherwise(path)), sorted_query
    )
    return bind_once(regexp_replace(key, r"[\x00-\x20]", "%20"), _shorten_key)


def _shorten_key(key: Column) -> Column:
    shortened = concat(left(key, lit(_MAX_KEY_LENGTH)), md5(key))
    return when(F.length(key) > _MAX_KEY_LENGTH, shortened).otherwise(key)


def url_prefix(url: Column | str) -> Column:
    """Build the index line prefix that matches all captures of a URL."""
    return concat(url_key(url), lit(" "))


def capture_prefix(url: Column | str, page_id: Column) -> Column:
    """Build the index line prefix that matches a single capture."""
    return concat(
        url_prefix(url), coalesce(page_id.cast("string"), lit(NO_ID)), lit(" ")
    )


def domain_prefixes(domain: Column) -> Column:
    """Build the index line prefixes that match a domain, including all ports and subdomains."""
    return array(
        *(concat(_reverse_host(domain), lit(delimiter)) for delimiter in "),:")
    )


def write_index(
    captures: DataFrame, folder: Location, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Write an index of captures (prefix, file, offset, length).

    Returns one row per ``part``, with its ``first_line``.
    """

    def write_partition(batches: Batches) -> Batches:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        sparse_index = []
        while block := list(islice(lines, block_lines)):
            if not sparse_index:
                block_writer = NewFile(folder)
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            sparse_index.append(
                (block[0], block_writer.write(compressed), len(compressed))
            )
        if sparse_index:
            block_writer.publish(f"{block_writer.digest}.cdx.gz")
            index_writer = NewFile(folder)
            index_writer.write(json.dumps(sparse_index).encode())
            index_writer.publish(f"{block_writer.digest}.json")
            yield pa.record_batch(
                {"part": [block_writer.digest], "first_line": [sparse_index[0][0]]}
            )

    line = concat("prefix", concat_ws(" ", *ENTRY.names)).alias("line")
    sorted_lines = (
        captures.select(line).repartitionByRange("line").sortWithinPartitions("line")
    )
    return sorted_lines.mapInArrow(write_partition, "part string, first_line string")


def _find_prefix_range(first_lines: Sequence[str], prefix: str) -> range:
    """Given each sorted run's first line, return the indices of runs that may hold ``prefix``."""
    upper_bound = prefix[:-1] + chr(ord(prefix[-1]) + 1)
    return range(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, upper_bound),
    )


class IndexReader:
    """A per-task index reader with LRU caches for sparse indexes and blocks."""

    def __init__(self, folder: Location, parts: Sequence[tuple[str, str]]):
        self._folder = folder
        self._first_lines = [line for line, _ in parts]
        self._parts = [part for _, part in parts]
        self._directory = lru_cache(4)(self._read_directory)
        self._block = lru_cache(_BLOCK_CACHE_SIZE)(self._read_block)

    def _read_directory(self, part: str) -> tuple[tuple, ...]:
        with open_file(self._folder, f"{part}.json") as index_file:
            return tuple(zip(*json.loads(index_file.read())))

    def _read_block(self, part: str, offset: int, length: int) -> list[str]:
        with open_file(self._folder, f"{part}.cdx.gz") as block_file:
            return (
                gzip.decompress(block_file.read_at(length, offset))
                .decode()
                .split("\n")[:-1]
            )

    def parts_for(self, prefix: str) -> list[str]:
        return [self._parts[i] for i in _find_prefix_range(self._first_lines, prefix)]

    def find(self, prefix: str, parts: Sequence[str] | None = None) -> Iterator[tuple]:
        """Yield the file, offset and length of each capture whose line starts with ``prefix``."""
        for part in parts or self.parts_for(prefix):
            first_lines, offsets, lengths = self._directory(part)
            for block_idx in _find_prefix_range(first_lines, prefix):
                lines = self._block(part, offsets[block_idx], lengths[block_idx])
                for line_idx in _find_prefix_range(lines, prefix):
                    if lines[line_idx].startswith(prefix):
                        _, file, offset, length = lines[line_idx].rsplit(" ", 3)
                        yield file, int(offset), int(length)


class CaptureIndex:
    """A persisted index. Only the first line of each part (one per sort task) is broadcast."""

    def __init__(self, folder: Location, parts: DataFrame):
        sorted_parts = sorted(map(tuple, parts.select("first_line", "part").collect()))
        self._folder = folder
        self._parts = parts.sparkSession.sparkContext.broadcast(sorted_parts)

    def reader(self) -> IndexReader:
        return IndexReader(self._folder, self._parts.value)

    def look_up(self, prefixes: DataFrame) -> DataFrame:
        """Return the ``file``, ``offset`` and ``length`` of the captures matching each ``prefix``.

        Prefixes are partitioned by index part and sorted, so they share a single read of each
        block, and a large site is scanned in parallel by as many tasks as it has parts.
        """

        def assign_parts(batches: Batches) -> Batches:
            reader = self.reader()
            for batch in batches:
                parts = map(reader.parts_for, batch["prefix"].to_pylist())
                yield batch.append_column(
                    "parts", pa.array(parts, pa.list_(pa.string()))
                )

        def search_parts(batches: Batches) -> Batches:
            reader = self.reader()
            queries = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            matches = (
                entry
                for prefix, part in queries
                for entry in reader.find(prefix, [part])
            )
            return record_batches(matches, ENTRY)

        return (
            prefixes.select("prefix")
            .dropna()
            .distinct()
            .mapInArrow(assign_parts, "prefix string, parts array<string>")
            .select("prefix", explode("parts").alias("part"))
            .hint("rebalance", "part")
            .sortWithinPartitions("part", "prefix")
            .mapInArrow(search_parts, "file string, offset long, length long")
        )
