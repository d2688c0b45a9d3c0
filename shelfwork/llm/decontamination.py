"""Detect documents that contain an item from an evaluation benchmark.

Windows of roughly item size slide over every document with a stride of one word. A window whose
SimHash is close to that of an item window becomes a candidate and is verified using weighted
shingles. The benchmark index is sent to the tasks, so the scan does not shuffle the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwork.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    distinct,
    hash_ngrams,
    find_run_starts,
    hash_words,
)
from shelfwork.llm.columns import apply_text_udf, text_key, text_or_empty, with_findings
from shelfwork.llm.simhash import (
    HammingIndex,
    WindowFingerprints,
    entries_per_fingerprint,
)
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.operators.skew import salted_join

_MATCHES_SCHEMA = "array<struct<item_id: long, first_word: long, similarity: double>>"
_WINDOWS_PER_STEP = 16_384
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    Words are case-insensitive runs of letters and digits. A passage's similarity is the fraction
    of the item's IDF-weighted shingles that it contains. An item shorter than one shingle requires
    an exact match, and an item without words never matches.

    All windows within Hamming distance ``radius`` are verified, which covers every verbatim copy.
    A benchmark whose index would exceed ``max_index_entries`` is searched in multiple passes.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 9
    max_index_entries: int = 16_000_000

    def window_size(self, item_words: int) -> int:
        """Return an item's window size, at most the length of the shortest matching excerpt.

        Sizes grow in steps of about 20% so that a few cover all items, and are odd to avoid ties.
        """
        overlap = self.shingle_words - 1
        min_excerpt_words = min(
            item_words, self.min_similarity * (item_words - overlap) + overlap
        )
        size = 1
        while (next_size := max(size + 2, size * 6 // 5 | 1)) <= min_excerpt_words:
            size = next_size
        return size


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``benchmark_matches``, the best-matching passage for each item found in a row.

    Each match has ``item_id``, ``first_word`` and ``similarity``. Null texts are treated as empty,
    null ids are treated like any other id, and duplicate rows get the same result.

    A benchmark that fits in one index needs one document scan and no shuffle. A larger one needs
    one scan per index, so that a task holds only one in memory, plus a join with the matches.
    """
    match_cols = _iter_match_columns(benchmark, config)
    first = next(match_cols, F.array().cast(_MATCHES_SCHEMA))
    second = next(match_cols, None)
    if second is None:
        return documents.withColumn(
            "benchmark_matches", F.sort_array(F.array_distinct(first))
        )

    matches = union_all(
        materialize_as_parquet(
            documents.select("doc_id", text_key(), F.explode(match_col).alias("match"))
        )
        for match_col in chain([first, second], match_cols)
    )
    matches_by_doc = matches.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), "text_key"
    ).agg(F.sort_array(F.collect_set("match")).alias("benchmark_matches"))
    return with_findings(documents, matches_by_doc, "benchmark_matches")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    marked = mark_contamination(rows, benchmark, config)
    return marked.filter(F.size("benchmark_matches") == 0).select("row.*")


def _iter_match_columns(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield one column per benchmark chunk, listing the chunk's matches in ``text``."""
    for items in _iter_item_chunks(_compute_idf_weights(benchmark, config), config):
        yield apply_text_udf(_BenchmarkIndex(items, config).search, _MATCHES_SCHEMA)


def _compute_idf_weights(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item that has words, with its shingles and their IDF weights."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return hash_ngrams(
            _hash_normalized_words(texts), config.shingle_words
        ).to_longs()

    word_hashes = apply_text_udf(
        lambda texts: _hash_normalized_words(texts).to_binary(), "binary"
    )
    items = materialize_as_parquet(
        benchmark.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
        .distinct()
        .select(
            F.struct("item_id", text_key()).alias("item"),
            word_hashes.alias("words"),
            F.array_distinct(apply_text_udf(hash_shingles, "array<long>")).alias("set"),
        )
    )
    shingles = items.select("item", F.explode("set").alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    return (
        salted_join(shingles, weights, "shingle", by="item")
        .groupBy("item")
        .agg(
            F.array_sort(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weighted"
            )
        )
        .join(items, "item")
        .select("item.item_id", "words", "weighted.shingle", "weighted.weight")
    )


def _iter_item_chunks(items: DataFrame, config: MatchConfig) -> Iterator[list[Row]]:
    """Stream the items to the driver in chunks of bounded index size."""
    max_windows = config.max_index_entries // entries_per_fingerprint(config.radius)
    chunk, chunk_windows = [], 0
    for item in materialize_as_parquet(items).toLocalIterator():
        num_words = len(item.words) // 8
        item_windows = num_words - config.window_size(num_words) + 1
        if chunk and chunk_windows + item_windows > max_windows:
            yield chunk
            chunk, chunk_windows = [], 0
        chunk.append(item)
        chunk_windows += item_windows
    if chunk:
        yield chunk


class _BenchmarkIndex:
    """Search index over a chunk of items. Each task builds the Hamming tables lazily."""

    def __init__(self, items: list[Row], config: MatchConfig) -> None:
        self.matching = config
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        words = [np.frombuffer(item.words, np.uint64) for item in items]
        self.words = RaggedArray.of_lengths(
            np.concatenate(words), [len(hashes) for hashes in words]
        )
        item_indices = np.repeat(
            np.arange(len(items)), [len(item.shingle) for item in items]
        )
        shingles = np.concatenate([item.shingle for item in items]).view(np.uint64)
        weights = np.concatenate([item.weight for item in items])
        keys = _item_shingle_keys(item_indices, shingles)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.shares = (weights / np.bincount(item_indices, weights)[item_indices])[
            order
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = _hash_normalized_words(texts)
        rows, items, starts = self._candidates(words)
        similarity = self._similarities(words, rows, items, starts)
        order = np.lexsort((starts, -similarity, items, rows))
        best = order[find_run_starts(rows[order], items[order])]
        best = best[similarity[best] >= self.matching.min_similarity]
        first_words = np.maximum(starts[best] - words.offsets[rows[best]], 0)
        matches = pa.StructArray.from_arrays(
            [self.item_ids.take(items[best]), first_words, similarity[best]],
            ["item_id", "first_word", "similarity"],
        )
        return pa.ListArray.from_arrays(
            rows[best].searchsorted(range(len(texts) + 1)), matches
        )

    @cached_property
    def _by_size(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to its Hamming index and each window's item index and offset."""
        sizes = np.array(
            [self.matching.window_size(num_words) for num_words in self.words.lengths]
        )
        indexes = {}
        for size in distinct(sizes).tolist():
            items = np.flatnonzero(sizes == size)
            fingerprints = [
                WindowFingerprints(self.words[item], size).of_size(size)
                for item in items
            ]
            indexes[size] = (
                HammingIndex(np.concatenate(fingerprints), self.matching.radius),
                np.repeat(items, [len(hashes) for hashes in fingerprints]),
                np.concatenate([np.arange(len(hashes)) for hashes in fingerprints]),
            )
        return indexes

    def _candidates(self, words: RaggedArray) -> np.ndarray:
        """Return the text index, item index and implied item start for each SimHash match."""
        candidates = [np.zeros((3, 0), np.int64)]
        max_size = max(self._by_size)
        for batch_start in range(0, len(words.values), _WINDOWS_PER_STEP):
            batch_words = words.values[
                batch_start : batch_start + _WINDOWS_PER_STEP + max_size
            ]
            fingerprints = WindowFingerprints(batch_words, max_size)
            for size, (index, items, item_offsets) in self._by_size.items():
                windows, entries = index.search(
                    fingerprints.of_size(size)[:_WINDOWS_PER_STEP]
                )
                windows += batch_start
                rows = words.rows_at(windows)
                hits = np.stack([rows, items[entries], windows - item_offsets[entries]])
                candidates.append(hits[:, windows + size <= words.offsets[rows + 1]])
        return np.unique(np.hstack(candidates), axis=1)

    def _similarities(
        self,
        words: RaggedArray,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Compute each candidate's exact similarity, padding its passage to allow insertions."""
        lengths = self.words.lengths[items]
        margin = np.maximum(lengths - self.matching.shingle_words, 0) // 8
        ends = np.minimum(starts + lengths + margin, words.offsets[rows + 1])
        starts = np.maximum(starts - margin, words.offsets[rows])
        similarity = np.zeros(len(rows))
        for batch_start in range(0, len(rows), _WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
            passages = words.stretches(starts[batch], ends[batch] - starts[batch])
            shingles = hash_ngrams(passages, self.matching.shingle_words)
            candidates = np.repeat(np.arange(len(shingles)), shingles.lengths)
            keys = _item_shingle_keys(items[batch][candidates], shingles.values)
            entries = np.searchsorted(self.keys, keys) % len(self.keys)
            matched = distinct(
                (candidates * len(self.keys) + entries)[self.keys[entries] == keys]
            )
            candidates, entries = np.divmod(matched, len(self.keys))
            similarity[batch] = np.bincount(
                candidates, self.shares[entries], len(shingles)
            )
        return similarity.round(9)


def _item_shingle_keys(item_indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shingles + item_indices.astype(np.uint64) * GOLDEN_RATIO_64


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data = RaggedArray.of_bytes(normalized)
    is_letter = data.values - ord("a") < 26
    is_digit = data.values - ord("0") < 10
    return hash_words(data, is_letter | is_digit | (data.values >= 0x80))
