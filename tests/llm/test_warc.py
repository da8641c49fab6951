"""Archives are valid WARC, and index lookups return exactly the requested pages."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from ridgemill.llm import jobs, jobs_sql
from ridgemill.llm.capture_index import url_key
from ridgemill.llm.warc import Archive, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, run_sql
from tests.support import assert_same_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def _make_pages() -> list[tuple]:
    """Build pages with edge-case payloads and URLs, a frequently captured URL and duplicates."""
    hosts = [
        "example.com",
        "blog.example.com",
        "example.com:8080",
        "examples.com",
        "example.org",
    ]
    rows = [
        (n, f"https://{hosts[n % 5]}/{n}", f"<p>{n % 90}</p>") for n in range(100, 300)
    ]
    rows += [
        (n, f"http://example.net/odd/{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (n, "http://www.example.net/busy", f"version {n}") for n in range(300, 360)
    ]
    edge_case_urls = [
        None,
        "",
        "no url",
        "http://example.net/a b\r\nWARC-Type: x",
        "http://é.example/ü",
    ]
    rows += [(400 + n, url, "shared") for n, url in enumerate(edge_case_urls)]
    rows += [(410, "http://example.net/" + "x" * 5000, "a\r\n\r\nWARC/1.1\r\n\r\n")]
    rows += [(None, "http://example.net/unnamed", html) for html in ("shared", "alone")]
    return (
        rows + [(420, "http://example.net/twice", "twice")] * 2 + [(-5, None, "twice")]
    )


def _expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    def build_record(page_id: int | None, html: str) -> tuple:
        same_payload_ids = [
            i for i, _, other in rows if (other or "") == html and i is not None
        ]
        canonical_id = max(same_payload_ids, default=None)
        payload = html.encode()
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        return (
            page_id,
            *(("revisit", canonical_id) if is_revisit else ("response", None)),
            payload,
        )

    return [build_record(page_id, html or "") for page_id, _, html in rows]


def _read_archived_pages(archive: Archive, pages):
    return archive.pages(pages).select("page_id", "record_type", "refers_to", "payload")


def _read_warc_records(path: Path):
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            fields = dict(line.decode()[:-2].split(": ", 1) for line in lines)
            yield fields, stream.read(int(fields["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archive")
    write_archive(
        make_dataframe(spark, _make_pages(), PAGES_SCHEMA),
        str(path),
        file_bytes=20_000,
        block_lines=7,
    )
    return path


def test_archive_pages_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "pages", jobs_sql.ARCHIVE_PAGES)
    assert_same_rows(jobs.archive_pages(spark, sample_dir), expected)


def test_edge_case_pages_round_trip_through_index(spark, folder):
    actual = _read_archived_pages(
        Archive(spark, str(folder)), make_dataframe(spark, _make_pages(), PAGES_SCHEMA)
    )
    assert_same_rows(actual, _expected_records(_make_pages()))


def test_small_payloads_are_not_deduplicated_with_partitioned_index(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = make_dataframe(spark, _make_pages(), PAGES_SCHEMA)
    archive = write_archive(pages, None, min_revisit_bytes=9, block_lines=3)
    assert_same_rows(
        _read_archived_pages(archive, pages), _expected_records(_make_pages(), 9)
    )
    hot_url_df = spark.createDataFrame([("example.net/busy",)], "url string")
    assert archive.captures_of(hot_url_df).count() == 60


def test_independent_reader_parses_valid_warc_records(folder):
    files = [list(_read_warc_records(path)) for path in (folder / "warc").iterdir()]
    assert len(files) > 3 and all(
        file[0][0]["WARC-Type"] == "warcinfo" for file in files
    )
    records = [record for file in files for record in file[1:]]
    assert len(records) == len(_make_pages())
    blocks = {
        f["WARC-Record-ID"]: block
        for f, block in records
        if f["WARC-Type"] == "response"
    }
    for fields, _ in records:
        response = blocks[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        digest = hashlib.sha1(response.partition(b"\r\n\r\n")[2]).digest()
        assert (
            fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(digest).decode()
        )


def test_index_is_sorted_with_sparse_block_index(folder):
    for part in (folder / "index").glob("*.cdx.gz"):
        lines = gzip.decompress(part.read_bytes()).decode().split("\n")[:-1]
        block_index = json.loads(
            Path(str(part).replace(".cdx.gz", ".json")).read_text()
        )
        assert (
            lines == sorted(lines)
            and [first for first, *_ in block_index] == lines[::7]
        )


def test_lookups_by_url_and_by_site(spark, folder):
    archive = Archive(spark, str(folder))
    urls = [
        "HTTPS://Example.net:443/busy#top",
        "example.com/10",
        "http://a.a/",
        "http://z.zz/",
    ]
    captures = archive.captures_of(spark.createDataFrame(zip(urls), "url string"))
    assert_same_rows(captures.select("page_id"), zip(range(300, 360)))
    domains = spark.createDataFrame(
        zip(["example.com", "blog.example.com"]), "domain string"
    )
    expected = [n for n in range(100, 300) if n % 5 < 3]
    assert_same_rows(archive.sites(domains).select("page_id"), zip(expected))


def test_url_keys(spark):
    keys = {
        "https://www.Example.com": "com,example)/",
        "http://user@blog.example.com:8080/A/b?z=1&a=2#part": "com,example,blog:8080)/A/b?a=2&z=1",
        "example.org.:80?": "org,example)/",
        "http://example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls = spark.createDataFrame(zip(keys), "url string")
    assert dict(urls.select("url", url_key("url")).collect()) == keys


def test_corrupt_record_raises_on_read(spark, tmp_path):
    pages = make_dataframe(
        spark, [(1, "http://example.com/", "some page")], PAGES_SCHEMA
    )
    archive = write_archive(pages, str(tmp_path))
    (file,) = (tmp_path / "warc").iterdir()
    # Deliberately corrupt the end of the only page record.
    file.write_bytes(file.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        archive.pages(pages).collect()


def test_empty_input_writes_empty_archive(spark):
    archive = write_archive(make_dataframe(spark, [], PAGES_SCHEMA), None)
    assert archive.pages(
        make_dataframe(spark, [(1, "http://example.com/", "")], PAGES_SCHEMA)
    ).isEmpty()
