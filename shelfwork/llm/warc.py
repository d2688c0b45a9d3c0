"""Write, index and read web archives in the WARC 1.1 format.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated:
a shared payload is stored once, and the other pages get revisit records. An archive consists of
the files listed in its index and is committed once that index is complete, so orphaned files from
lost executors or failed jobs are never read.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwork.llm import capture_index
from shelfwork.llm.columns import to_record_batches, iter_rows, text_or_empty
from shelfwork.llm.task_files import TaskFolder
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.operators.skew import salted_join

RESPONSE, REVISIT = "response", "revisit"

# WARC 1.1 profile for a revisit whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
# Per-task LRU cache size. Avoids rereading a response that many revisits refer to.
_RECORD_CACHE_SIZE = 32

_RECORD_LOCATION_SCHEMA = "struct<file: string, offset: long, length: long>"
_CAPTURE_ARROW_TYPES = {
    "url": pa.string(),
    "digest": pa.string(),
    "record_type": pa.string(),
    "is_original": pa.bool_(),
    "place": pa.struct(
        {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    ),
}
_PAGE_ARROW_TYPES = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Minimum payload size to deduplicate, file and index block sizes, and compression level."""

    min_revisit_bytes: int = 100
    file_bytes: int = 64 << 20
    lines_per_block: int = capture_index.LINES_PER_BLOCK
    compression_level: int = 4


@dataclass(frozen=True)
class WarcArchive:
    """A directory of WARC files and their capture index on shared storage."""

    folder: str

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> None:
        """Write a new archive with one record per row of ``pages_df`` (page_id, url, html).

        Among identical payloads, the page with the smallest ``page_id`` becomes the response. A
        null html or url is treated as empty. Revisits never refer to a row with a null
        ``page_id``. Duplicate rows each get a record, and other columns are ignored.
        """
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_files = partial(_write_files, self._records, date, layout)
        records_df = _with_originals(pages_df, layout.min_revisit_bytes)
        captures_df = materialize_as_parquet(
            records_df.mapInArrow(
                write_files, from_arrow_schema(pa.schema(_CAPTURE_ARROW_TYPES))
            )
        )
        capture_index.write_index(
            _build_index_entries(captures_df), self._index, layout.lines_per_block
        )

    def pages_at(self, urls_df: DataFrame) -> DataFrame:
        """Return each capture of the URLs in column ``url`` once, matching on canonicalized URL.

        The result has ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. A
        revisit's payload is read from its original response. A digest mismatch raises an error.
        """
        return self._read(urls_df.select(*capture_index.url_range(F.col("url"))))

    def pages_under(self, domains_df: DataFrame) -> DataFrame:
        """Like ``pages_at``, but return all captures in each ``domain`` and its subdomains."""
        return self._read(
            domains_df.select(capture_index.domain_ranges(F.col("domain")))
        )

    def _read(self, key_ranges_df: DataFrame) -> DataFrame:
        entry = F.from_json(
            "value",
            f"place {_RECORD_LOCATION_SCHEMA}, original {_RECORD_LOCATION_SCHEMA}",
        ).alias("entry")
        return (
            capture_index.search_index(key_ranges_df, self._index)
            .select(entry)
            .select("entry.*")
            .repartition("place.file", F.shiftright("place.offset", 16))
            .sortWithinPartitions("place")
            .mapInArrow(
                partial(_read_pages, self._records),
                from_arrow_schema(pa.schema(_PAGE_ARROW_TYPES)),
            )
        )

    @property
    def _records(self) -> str:
        return f"{self.folder}/records"

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"


def encode_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = headers | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and HTTP response payload."""
    header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return (
        headers,
        body[: int(headers["Content-Length"])].partition(_HEADER_TERMINATOR)[2],
    )


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For duplicated payloads, add the id and URL of the page with the smallest ``page_id``."""
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    digests_df = materialize_as_parquet(
        records_df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    originals_df = materialize_as_parquet(
        digests_df.groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    joined_df = salted_join(
        records_df, originals_df, "digest", "left", by="page_id", like=digests_df
    )
    return joined_df.select(
        *records_df.columns,
        F.col("original.page_id").alias("original_id"),
        F.col("original.url").alias("original_url"),
    )


def _build_index_entries(captures_df: DataFrame) -> DataFrame:
    """Map each record's URL key to its location and, for a revisit, its response's location."""
    is_revisit = F.col("record_type") == REVISIT
    first_location = F.min("place").alias("original")
    originals_df = (
        captures_df.where("is_original").groupBy("digest").agg(first_location)
    )
    revisits_df = salted_join(
        captures_df.where(is_revisit), originals_df, "digest", by="place"
    )
    return materialize_as_parquet(
        union_all([captures_df.where(~is_revisit), revisits_df]).select(
            capture_index.url_key(F.col("url")).alias("key"),
            F.to_json(F.struct("place", "original", "digest", "url")).alias("value"),
        )
    )


def _write_files(
    uri: str, date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
        record = encode_record(headers | {"WARC-Date": date}, block)
        return gzip.compress(record, layout.compression_level, mtime=0)

    folder = TaskFolder(uri)
    pages = iter_rows(batches)
    while True:
        buffer, captures = bytearray(), []
        for page_id, url, payload, digest, original_id, original_url in pages:
            headers = _build_page_headers(
                page_id, url, digest, original_id, original_url
            )
            if not buffer:
                buffer += encode_gzip_member(
                    *_build_warcinfo(headers["WARC-Record-ID"])
                )
            record_type = headers["WARC-Type"]
            http_header = (
                _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + _HEADER_TERMINATOR
            )
            record = encode_gzip_member(
                headers,
                http_header + payload if record_type == RESPONSE else http_header,
            )
            is_original = record_type == RESPONSE and original_id is not None
            captures.append(
                ((url, digest, record_type, is_original), (len(buffer), len(record)))
            )
            buffer += record
            if len(buffer) >= layout.file_bytes:
                break
        if not captures:
            return
        file_name = folder.write(buffer, ".warc.gz")
        yield from to_record_batches(
            (
                (*metadata, (file_name, *byte_range))
                for metadata, byte_range in captures
            ),
            _CAPTURE_ARROW_TYPES,
        )


def _build_warcinfo(first_record_id: str) -> tuple[dict[str, object], bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(first_record_id),
        "Content-Type": "application/warc-fields",
    }
    return headers, b"software: shelfwork\r\nformat: WARC File Format 1.1\r\n"


def _build_page_headers(
    page_id: int | None,
    url: str,
    digest: str,
    original_id: int | None,
    original_url: str | None,
) -> dict[str, object]:
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Target-URI": quote(url, punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original_id in (None, page_id):
        return headers
    return headers | {
        "WARC-Type": REVISIT,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original_id, original_url, digest),
        "WARC-Refers-To-Target-URI": quote(original_url, punctuation),
        "Refers-To-Page-ID": original_id,
    }


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _read_pages(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)

    @lru_cache(_RECORD_CACHE_SIZE)
    def read_record(
        file: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return decode_record(gzip.decompress(folder.read(file, offset, length)))

    def read_page(location: dict, original_location: dict | None) -> tuple:
        headers, payload = read_record(**location)
        if original_location:
            _, payload = read_record(**original_location)
        if (
            headers["WARC-Payload-Digest"]
            != f"sha256:{hashlib.sha256(payload).hexdigest()}"
        ):
            raise ValueError(
                f"the record at {location} does not match its payload digest"
            )
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        return (
            page_id,
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            refers_to,
            payload,
        )

    return to_record_batches(
        (read_page(*locations) for locations in iter_rows(batches)), _PAGE_ARROW_TYPES
    )
