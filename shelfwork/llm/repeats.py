"""Exact substring deduplication: remove passages that already occur in an earlier document.

A *window* is ``min_bytes`` consecutive bytes of one document. Identical windows are adjacent in a
suffix array, but a corpus-wide suffix array does not fit in memory. Text is therefore partitioned
into small shards that co-locate identical windows, and each shard builds its own suffix array:

1. A window's *anchor* is its minimizer: the smallest hash among its shorter substrings. Identical
   windows have the same anchor, and adjacent windows usually share one.
2. An aggregation computes each anchor's document count (``holders``) and picks one of its locations
   as its routing key (``homes``). The anchors of a passage have the same routing key, so the
   passage is shuffled as one fragment. A window whose anchor occurs in only one document cannot
   match another document and is filtered out before the shuffle.
3. Each shard finds duplicates using longest common prefixes from the Burrows-Wheeler transform.

Hot anchors, which occur in very many documents, are salted across several shards. The earliest
occurrences of a window in those shards are then compared in an extra pass, in which each window is
its own anchor. Hashes are only used for partitioning: a collision costs time but never changes the
result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    RaggedArray,
    changes,
    sliding_uint64,
    mix64,
    find_run_starts,
    iter_text_slices,
)
from shelfwork.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from shelfwork.llm.columns import text_key, count_bytes, with_findings
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.session import get_shuffle_partitions

_ANCHORS_PER_BATCH = 600_000
_SHARDS_PER_BATCH = 8

# A fragment is a byte range of a document. Null content marks a confirmed duplicate.
_FRAGMENT_SCHEMA = "doc_id long, text_key long, start long, end long, content binary"
# Anchor statistics are shuffled as packed arrays, one row per (batch, tally) pair. ``tally`` is the
# hash partition in which an anchor's statistics are aggregated.
_ANCHOR_STATS_DTYPES = {"anchors": np.uint64, "homes": np.uint32, "holders": np.uint32}
_ANCHOR_STATS_SCHEMA = (
    "batch long, tally long, anchors binary, homes binary, holders binary"
)


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, docs_per_shard: int = 256
) -> DataFrame:
    """Remove every byte in a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed``, the maximal removed spans as end-exclusive byte offsets, and ``kept``, the
    remaining bytes, which may be cut in the middle of a character. Existing columns of those names
    are replaced. Windows are matched against the original input, not the deduplicated output.

    A null text is treated as empty. Rows with the same ``doc_id`` are all retained and are not
    deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching and keep
    their full text.
    """
    spans_df = find_repeated_spans(documents, min_bytes, docs_per_shard)
    spans_by_doc_df = spans_df.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    annotated_df = with_findings(documents, spans_by_doc_df, "removed")
    return annotated_df.withColumn("kept", _remove_byte_spans(F.col("removed")))


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, docs_per_shard: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``start`` and ``end`` for each maximal duplicate span.

    Hot anchors are salted across enough shards to leave about ``docs_per_shard`` documents in each.
    """
    if min_bytes < 2 or docs_per_shard < 2:
        raise ValueError("min_bytes and holders_per_shard must be at least 2")
    fragments = documents.select(
        F.col("doc_id").cast("long"),
        text_key(),
        F.lit(0).cast("long").alias("start"),
        F.octet_length("text").cast("long").alias("end"),
        F.col("text").cast("binary").alias("content"),
    ).filter(F.col("doc_id").isNotNull() & (F.col("end") >= min_bytes))

    duplicate_dfs = [fragments.limit(0)]
    dedup_pass = _Pass(min_bytes, max(min_bytes // 2 - 1, 1), docs_per_shard)
    while size := count_bytes(fragments, "content"):
        result_df = materialize_as_parquet(
            dedup_pass.sized(size, get_shuffle_partitions(documents.sparkSession))(
                fragments
            )
        )
        duplicate_dfs.append(result_df.filter(F.col("content").isNull()))
        fragments = result_df.filter(F.col("content").isNotNull())
        dedup_pass = replace(dedup_pass, anchor_bytes=min_bytes)
    return _merge_spans(union_all(duplicate_dfs).drop("content"))


@dataclass(frozen=True)
class _Pass:
    """One deduplication pass. Outputs confirmed duplicates and fragments that need another pass."""

    min_bytes: int
    anchor_bytes: int
    holders_per_shard: int
    batches: int = 1
    shards: int = 1

    def sized(self, text_bytes: int, num_tasks: int) -> "_Pass":
        estimated_anchors = 2 * text_bytes // (self.min_bytes - self.anchor_bytes + 2)
        num_batches = estimated_anchors // _ANCHORS_PER_BATCH + 1
        return replace(
            self,
            batches=max(num_batches, num_tasks),
            shards=max(num_batches * _SHARDS_PER_BATCH, 4 * num_tasks),
        )

    def __call__(self, fragments: DataFrame) -> DataFrame:
        batched_df = fragments.withColumn(
            "batch", F.pmod(F.xxhash64("doc_id"), self.batches)
        )
        shared_anchors_df = (
            batched_df.groupBy("batch")
            .applyInArrow(lambda batch: self._census(batch), _ANCHOR_STATS_SCHEMA)
            .groupBy("tally")
            .applyInArrow(_find_shared_anchors, _ANCHOR_STATS_SCHEMA)
        )
        return (
            batched_df.groupBy("batch")
            .cogroup(shared_anchors_df.groupBy("batch"))
            .applyInArrow(
                lambda batch, stats: self._deal(batch, stats),
                f"{_FRAGMENT_SCHEMA}, shard long",
            )
            .groupBy("shard")
            .applyInArrow(lambda shard: self._compare(shard), _FRAGMENT_SCHEMA)
        )

    def _census(self, batch: pa.Table) -> pa.Table:
        """Pre-aggregate a batch to one entry per distinct anchor, keyed by ``tally`` partition."""
        batch = batch.sort_by("doc_id")
        anchors, rows, starts, _ = self._anchored_runs(
            batch["content"].combine_chunks()
        )
        order = np.argsort(anchors, kind="stable")
        anchors, rows = anchors[order], rows[order]
        doc_ids = batch["doc_id"].to_numpy()[rows]
        # Route by 4 KB page of a document, so copies of a long text are spread over many shards.
        pages = (batch["start"].to_numpy()[rows] + starts[order]) >> 12
        routing_keys = mix64(mix64(doc_ids) + pages.astype(np.uint64)).astype(np.uint32)
        group_starts = find_run_starts(anchors)
        doc_counts = np.add.reduceat(
            changes(anchors, doc_ids), group_starts, dtype=np.uint32
        )
        anchors = anchors[group_starts]
        tally_ids = (anchors >> np.uint64(32)) * np.uint64(self.batches) >> np.uint64(
            32
        )
        batch_ids = np.broadcast_to(batch["batch"][0].as_py(), len(anchors))
        return _serialize_anchor_stats(
            batch_ids,
            tally_ids,
            anchors,
            np.minimum.reduceat(routing_keys, group_starts),
            doc_counts,
        )

    def _deal(self, batch: pa.Table, anchor_stats: pa.Table) -> pa.Table:
        """Extract the windows with shared anchors as fragments and assign each to a shard."""
        contents = batch["content"].combine_chunks()
        anchors, rows, starts, ends = self._anchored_runs(contents)
        shared_anchors, routing_keys, doc_counts = _deserialize_anchor_stats(
            anchor_stats
        )
        stats_indices = pc.index_in(anchors, pa.array(shared_anchors))
        is_shared = stats_indices.is_valid().to_numpy(zero_copy_only=False)
        stats_indices = stats_indices.drop_null().to_numpy()
        rows = rows[is_shared]
        starts = starts[is_shared]
        ends = ends[is_shared]

        # Round up to a power of two, so the anchors of a passage usually get the same salt count.
        load_factors = np.maximum(doc_counts[stats_indices] / self.holders_per_shard, 1)
        num_salts = np.exp2(np.ceil(np.log2(load_factors))).astype(np.uint64)
        salts = mix64(batch["doc_id"].to_numpy())[rows] % num_salts
        # Salted anchors go to odd-numbered shards.
        shards = 2 * (
            mix64(routing_keys[stats_indices] + salts * GOLDEN_RATIO_64)
            % np.uint64(self.shards)
        ) + (num_salts > 1)

        is_first = changes(rows, shards)
        is_first[1:] |= starts[1:] != ends[:-1]
        ends = ends[np.roll(is_first, -1)] + self.min_bytes - 1
        fragments = _slice_fragments(
            batch,
            rows[is_first],
            starts[is_first],
            ends,
            RaggedArray.of_bytes(contents),
        )
        return fragments.append_column(
            "shard", pa.array(shards[is_first].astype(np.int64))
        )

    def _compare(self, shard: pa.Table) -> pa.Table:
        """Return a shard's duplicate fragments, plus the unresolved ones if the shard is salted."""
        texts = RaggedArray.of_bytes(shard["content"].combine_chunks())
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), texts.lengths)
        is_window = np.arange(len(rows)) + self.min_bytes <= texts.offsets[1:][rows]

        suffix_array = build_suffix_array(texts.values, self.min_bytes)
        is_new_group = (
            compute_lcp_array(texts.values, suffix_array, self.min_bytes)
            < self.min_bytes
        )
        in_bounds = is_window[suffix_array]
        windows = suffix_array[in_bounds]
        group_ids = np.cumsum(is_new_group)[in_bounds]
        doc_ids = shard["doc_id"].to_numpy()[rows[windows]]
        group_starts = find_run_starts(group_ids)
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        is_duplicate = np.zeros(len(rows), bool)
        is_duplicate[windows] = doc_ids > np.repeat(
            min_doc_ids, np.diff(group_starts, append=len(windows))
        )

        def to_fragments(mask: np.ndarray, contents: RaggedArray | None) -> pa.Table:
            boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            source_rows = rows[boundaries[::2]]
            starts, ends = boundaries.reshape(-1, 2).T - texts.offsets[source_rows]
            return _slice_fragments(
                shard, source_rows, starts, ends + self.min_bytes - 1, contents
            )

        is_unresolved = is_window & ~is_duplicate & bool(shard["shard"][0].as_py() % 2)
        return pa.concat_tables(
            [to_fragments(is_duplicate, None), to_fragments(is_unresolved, texts)]
        )

    def _anchored_runs(self, contents: pa.Array) -> list[np.ndarray]:
        """Return the anchor, row, start and end of each run of windows that share an anchor."""
        results = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
        for text_slice in iter_text_slices(contents):
            texts = RaggedArray.of_bytes(contents[text_slice])
            anchors = _apply_in_chunks(
                self._window_anchors, texts.values, self.min_bytes
            )
            window_ends = texts.offsets[1:] - self.min_bytes + 1
            is_first = changes(anchors)
            is_first[texts.offsets[:-1]] = is_first[window_ends] = True
            run_starts = np.flatnonzero(is_first)
            rows = texts.rows_at(run_starts)
            valid_runs = np.flatnonzero(run_starts < window_ends[rows])
            rows = rows[valid_runs]
            starts = run_starts[valid_runs]
            ends = run_starts[valid_runs + 1]
            row_offsets = texts.offsets[rows]
            results.append(
                (
                    mix64(anchors[starts]),
                    rows + text_slice.start,
                    starts - row_offsets,
                    ends - row_offsets,
                )
            )
        return [np.concatenate(column) for column in zip(*results)]

    def _window_anchors(self, data: np.ndarray) -> np.ndarray:
        block_hashes = mix64(
            sliding_uint64(data) & LOW_BYTE_MASKS[min(self.anchor_bytes, 8)]
        )
        hashes = block_hashes.copy()
        for offset in range(self.anchor_bytes - 8, 0, -8):
            hashes *= GOLDEN_RATIO_64
            hashes[:-offset] += block_hashes[offset:]
        num_covered = 1
        num_substrings = self.min_bytes - self.anchor_bytes + 1
        while step := min(num_covered, num_substrings - num_covered):
            hashes[:-step] = np.minimum(hashes[:-step], hashes[step:])
            num_covered += step
        return hashes


def _apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], data: np.ndarray, lookahead: int
) -> np.ndarray:
    """Apply a function that returns one value per position, in chunks that fit the CPU cache."""
    chunk_size = 1 << 15
    return np.concatenate(
        [
            func(data[start : start + chunk_size + lookahead])[:chunk_size]
            for start in range(0, len(data), chunk_size)
        ]
    )


def _find_shared_anchors(tally: pa.Table) -> pa.Table:
    """Return, per batch, the routing key and document count of anchors in multiple documents."""
    anchors, routing_keys, doc_counts = _deserialize_anchor_stats(tally)
    anchors_per_row = pc.binary_length(tally["anchors"]).to_numpy() // anchors.itemsize
    batch_ids = np.repeat(tally["batch"].to_numpy(), anchors_per_row)
    anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
    min_routing_keys = np.full(
        len(anchor_ids), np.iinfo(routing_keys.dtype).max, routing_keys.dtype
    )
    np.minimum.at(min_routing_keys, anchor_ids, routing_keys)
    totals = np.bincount(anchor_ids, doc_counts).clip(
        max=np.iinfo(doc_counts.dtype).max
    )[anchor_ids]
    shared = np.flatnonzero(totals > 1)
    tally_ids = np.broadcast_to(tally["tally"][0].as_py(), len(shared))
    return _serialize_anchor_stats(
        batch_ids[shared],
        tally_ids,
        anchors[shared],
        min_routing_keys[anchor_ids[shared]],
        totals[shared],
    )


def _serialize_anchor_stats(
    batch_ids: np.ndarray, tally_ids: np.ndarray, *stats: np.ndarray
) -> pa.Table:
    group_starts = find_run_starts(batch_ids, tally_ids)
    offsets = np.append(group_starts, len(batch_ids))
    columns = {
        "batch": batch_ids[group_starts].astype(np.int64),
        "tally": tally_ids[group_starts].astype(np.int64),
    }
    for (name, dtype), values in zip(_ANCHOR_STATS_DTYPES.items(), stats, strict=True):
        columns[name] = RaggedArray(values.astype(dtype), offsets).to_binary()
    return pa.table(columns)


def _deserialize_anchor_stats(anchor_stats: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(anchor_stats[name].to_pylist()), dtype)
        for name, dtype in _ANCHOR_STATS_DTYPES.items()
    ]


def _slice_fragments(
    fragments: pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    contents: RaggedArray | None,
) -> pa.Table:
    """Slice byte ranges of the given rows into new fragments."""
    base_offsets = fragments["start"].to_numpy()[rows]
    if contents is None:
        content = pa.nulls(len(rows), pa.binary())
    else:
        content = contents.stretches(
            contents.offsets[rows] + starts, ends - starts
        ).to_binary()
    return pa.table(
        {
            "doc_id": fragments["doc_id"].take(rows),
            "text_key": fragments["text_key"].take(rows),
            "start": base_offsets + starts,
            "end": base_offsets + ends,
            "content": content,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "text_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_byte_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted spans.

    The slices are cast to strings only so that ``array_join`` can concatenate them.
    """
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.octet_length(text_bytes)),
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
