"""All pages and URLs in these tests are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwork.llm.capture_index import url_key
from shelfwork.llm.queries import archived_pages
from shelfwork.llm.tables import read_table
from shelfwork.llm.task_files import TaskFolder
from shelfwork.llm.warc import WarcArchive, ArchiveLayout, decode_record
from shelfwork.operators.frames import create_literal_df
from tests.comparing import collect_sorted
from tests.llm.corpus import sort_rows, generate_text

SHARED, SMALL = "é" * 50, "x" * 99
# (page_id, url, html, expected refers_to page ID for revisit records)
PAGES = [
    (3, "https://www.books.test/a?y=2&x=1", SHARED, 2),
    (2, "http://blog.books.test:8080/", SHARED, None),
    (None, "http://bookshop.test/", SHARED, 2),
    *[(4, None, None, None), (5, "", "", None)],
    *[
        (6, "http://other.test/é b\r\nWARC-Type: forged", SMALL, None),
        (7, "?", SMALL, None),
    ],
    *[(8, "http://other.test/twice", "a\r\n\r\nWARC/1.1\r\n\r\n" * 9, None)] * 2,
    (9, "http://other.test/long", generate_text(1, 50_000), None),
    *[(n, "http://hot.test/", SHARED, 2) for n in range(10, 70)],
]


def write(spark, output_dir: Path, pages) -> WarcArchive:
    pages_df = create_literal_df(
        spark, pages, "page_id long, url string, html string, digest long"
    )
    archive = WarcArchive(str(output_dir))
    layout = ArchiveLayout(file_bytes=4_000, lines_per_block=3)
    archive.write(pages_df.repartition(3), datetime(2024, 1, 30, tzinfo=UTC), layout)
    return archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WarcArchive:
    return write(spark, tmp_path_factory.mktemp("archive"), PAGES)


def test_all_pages_round_trip(spark, archive):
    pages_df = archive.pages_at(
        create_literal_df(spark, [page[1:2] for page in PAGES], "url string")
    )
    assert collect_sorted(
        pages_df, "page_id", "payload", "record_type", "refers_to"
    ) == sort_rows(
        (
            page_id,
            (html or "").encode(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in PAGES
    )


def test_lookup_by_equivalent_url_and_by_domain(spark, archive):
    urls_df = create_literal_df(
        spark, zip(["HTTP://Books.test:80/a?x=1&y=2#z", "no.test"]), "url string"
    )
    assert collect_sorted(archive.pages_at(urls_df), "page_id", "payload") == [
        (3, SHARED.encode())
    ]
    domains_df = create_literal_df(spark, [("books.test",), (None,)], "domain string")
    assert collect_sorted(archive.pages_under(domains_df), "page_id") == [(2,), (3,)]


def test_files_contain_valid_concatenated_warc_records(archive):
    records = []
    for path in Path(archive.folder).glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        first_index = len(records)
        while remaining:
            assert remaining.startswith(b"WARC/1.1\r\n")
            records.append(decode_record(remaining)[0])
            remaining = remaining.partition(b"\r\n\r\n")[2][
                int(records[-1]["Content-Length"]) + 4 :
            ]
        assert records[first_index]["WARC-Type"] == "warcinfo"
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert sum(record["WARC-Type"] != "warcinfo" for record in records) == len(PAGES)
    assert {
        record["WARC-Refers-To"] for record in records if "WARC-Profile" in record
    } <= response_ids
    assert {record["WARC-Date"] for record in records} == {"2024-01-30T00:00:00Z"}


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://me@WWW.Books.test:443/A?b=2&a=1#c": "test,books)/A?a=1&b=2",
        "blog.books.test:8080": "test,books,blog:8080)/",
        "http://books.test/a b": "test,books)/a%20b",
        None: ")/",
    }
    urls_df = create_literal_df(spark, zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_write_is_idempotent_on_task_retry(tmp_path):
    file_names = {TaskFolder(str(tmp_path)).write(b"content", ".gz") for _ in range(2)}
    assert {path.name for path in tmp_path.iterdir()} == file_names
    assert TaskFolder(str(tmp_path)).read(*file_names, 3, 2) == b"te"


def test_empty_input(spark, tmp_path):
    urls_df = create_literal_df(spark, [("http://books.test/",)], "url string")
    assert write(spark, tmp_path, []).pages_at(urls_df).collect() == []


def test_sample_pages(spark, sample):
    pages = collect_sorted(read_table(spark, sample, "pages"), "page_id", "html")
    assert collect_sorted(
        archived_pages(spark, sample), "page_id", "payload_bytes", "payload_digest"
    ) == [
        (page_id, len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        for page_id, html in pages
    ]
