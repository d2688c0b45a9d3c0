"""A two-level index for locating the captures of a URL in a web archive.

Each line holds a URL key and a JSON value. Lines are sorted by key and compressed in gzip blocks,
and a sparse directory stores the first key and byte range of each block. A lookup binary-searches
the directory and reads only the blocks it needs. The lines are range-partitioned into shards, each
with its own directory, so a large host or a heavily captured URL is not confined to a single task.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.columns import to_record_batches, iter_rows
from shelfwork.llm.task_files import TaskFolder
from shelfwork.session import get_shuffle_partitions

LINES_PER_BLOCK = 1_000
# Cap the shard count because the full shard list is sent to every lookup task.
MAX_SHARDS = 10_000

_BLOCKS_PER_FILE = 256
_SHARD_SCHEMA = "first_key string, last_key string, directory string"
_MAX_UNICODE_CHAR = "\U0010ffff"
# Captures the host, port, path and query of a URL, skipping the optional scheme and userinfo.
_URL_PATTERN = (
    r"^(?:[a-zA-Z][\w+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key, e.g. ``org,example)/a?b=1&c=2``, so a domain's pages sort together.

    Drops the scheme, userinfo, ``www.``, default ports and fragment, lowercases the host and sorts
    the query parameters. A null URL is treated as an empty string.
    """
    cleaned_url = F.regexp_replace(
        F.trim(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(cleaned_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        _reverse_host(host),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")"),
        F.regexp_replace(path, "^/?", "/"),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def url_range(url: Column) -> list[Column]:
    """Return the ``low`` and ``high`` columns of the key range matching a single URL."""
    return [url_key(url).alias("low"), url_key(url).alias("high")]


def domain_ranges(domain: Column) -> Column:
    """Explode a domain into key ranges covering it, its subdomains and its non-default ports."""
    lower_bounds = F.array(
        *[F.concat(_reverse_host(domain), F.lit(delimiter)) for delimiter in "),:"]
    )
    upper_bounds = F.transform(
        lower_bounds, lambda low: F.concat(low, F.lit(_MAX_UNICODE_CHAR))
    )
    return F.inline(F.arrays_zip(lower_bounds, upper_bounds)).alias("low", "high")


def write_index(
    entries: DataFrame, index_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index ``key`` and single-line ``value`` rows. ``index_dir`` must not already hold an index."""
    num_shards = min(get_shuffle_partitions(entries.sparkSession), MAX_SHARDS)
    (
        entries.select("key", "value")
        .repartitionByRange(num_shards, "key", "value")
        .sortWithinPartitions("key", "value")
        .mapInArrow(partial(_write_shard, index_dir, lines_per_block), _SHARD_SCHEMA)
        .write.parquet(f"{index_dir}/shards")
    )


def search_index(key_ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return the ``value`` of each entry with a key in ``[low, high]``, once per distinct range."""
    shards_df = key_ranges.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{index_dir}/shards"
    )
    shards = sorted(map(tuple, shards_df.collect()))
    return (
        key_ranges.select("low", "high")
        .dropna()
        .mapInArrow(
            partial(_route_ranges_to_shards, shards),
            "directory string, low string, high string",
        )
        .distinct()
        .repartition("directory")
        .sortWithinPartitions("directory", "low")
        .mapInArrow(partial(_search_shards, index_dir), "value string")
    )


def _reverse_host(host: Column) -> Column:
    labels = F.split(F.regexp_replace(F.lower(host), r"^www[0-9]*\.|\.$", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


def _write_shard(
    uri: str, lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compress_block(entries: tuple[tuple[str, str], ...]) -> tuple[str, str, bytes]:
        lines = "".join(f"{key} {value}\n" for key, value in entries)
        return entries[0][0], entries[-1][0], gzip.compress(lines.encode(), 6, mtime=0)

    folder, directory = TaskFolder(uri), []
    all_blocks = map(compress_block, batched(iter_rows(batches), lines_per_block))
    for blocks in batched(all_blocks, _BLOCKS_PER_FILE):
        file_name = folder.write(b"".join(data for _, _, data in blocks), ".cdx.gz")
        offset = 0
        for first_key, last_key, data in blocks:
            directory.append((first_key, file_name, offset, len(data)))
            offset += len(data)
    if directory:
        file_name = folder.write(json.dumps(directory).encode(), ".json")
        shard = {
            "first_key": directory[0][0],
            "last_key": last_key,
            "directory": file_name,
        }
        yield pa.RecordBatch.from_pylist([shard])


def _route_ranges_to_shards(
    shards: list[tuple[str, str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_keys, last_keys = ([shard[i] for shard in shards] for i in (0, 1))
    requests = (
        (directory, low, high)
        for low, high in iter_rows(batches)
        for _, _, directory in shards[
            bisect_left(last_keys, low) : bisect_right(first_keys, high)
        ]
    )
    return to_record_batches(
        requests, dict.fromkeys(["directory", "low", "high"], pa.string())
    )


def _search_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)

    @lru_cache(1)
    def read_directory(file_name: str) -> tuple[list[str], list[list]]:
        blocks = json.loads(folder.read(file_name))
        return [block[0] for block in blocks], [block[1:] for block in blocks]

    @lru_cache(2)
    def read_block(file_name: str, offset: int, length: int) -> list[tuple[str, ...]]:
        lines = (
            gzip.decompress(folder.read(file_name, offset, length))
            .decode()
            .split("\n")[:-1]
        )
        return list(zip(*(line.split(" ", 1) for line in lines)))

    def iter_matches() -> Iterator[tuple[str]]:
        for directory, low, high in iter_rows(batches):
            first_keys, block_locations = read_directory(directory)
            first_block = max(bisect_left(first_keys, low) - 1, 0)
            for location in block_locations[
                first_block : bisect_right(first_keys, high)
            ]:
                keys, values = read_block(*location)
                yield from zip(
                    values[bisect_left(keys, low) : bisect_right(keys, high)]
                )

    return to_record_batches(iter_matches(), {"value": pa.string()})
