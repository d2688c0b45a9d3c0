"""Pack tokenised documents into fixed-capacity training sequences.

Each document first fills as many full sequences as possible. The remainders in a batch are then
packed into balanced bins using Karmarkar-Karp multiway differencing. Batches are independent, so
the job needs one shuffle of the text and one pass over it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import iter_text_slices
from shelfwork.llm.columns import text_or_empty, count_bytes
from shelfwork.llm.tokenizing import Encoder, read_tokenizer

BATCH_BYTES = 16 << 20

_PIECE_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS),
        "token_ids binary",
    ]
)

# (document index within the batch, start token offset, token count)
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequences hold ``capacity`` tokens, and ``end_id`` ends each document.

    Remainders are not split if they need at most a ``max_padding`` fraction more sequences than a
    perfect packing. Otherwise they are split further, so a higher value means fewer splits.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.01

    def arrange(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Split documents of the given lengths into pieces and return each sequence's pieces."""
        full_sequences = [
            [(doc_index, start, self.capacity)]
            for doc_index, length in enumerate(lengths)
            for start in range(0, length - self.capacity + 1, self.capacity)
        ]
        min_sequences = -(-sum(lengths) // self.capacity)
        slack = int(min_sequences * self.max_padding)
        max_piece_length = self.capacity
        while True:
            pieces = [
                (doc_index, start, min(max_piece_length, length - start))
                for doc_index, length in enumerate(lengths)
                for start in range(
                    length - length % self.capacity, length, max_piece_length
                )
            ]
            sizes = [size for _, _, size in pieces]
            bin_counts = range(
                min_sequences - len(full_sequences),
                min_sequences - len(full_sequences) + slack + 1,
                slack // 4 + 1,
            )
            for bins in (
                karmarkar_karp_partition(sizes, num_bins) for num_bins in bin_counts
            ):
                if all(load <= self.capacity for load, _ in bins):
                    return full_sequences + [
                        sorted(pieces[i] for i in indices) for _, indices in bins
                    ]
            max_piece_length //= 2


def pack(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per document piece, with the piece's position in its sequence.

    The columns are ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, ``sequence_id`` (unique but not consecutive), ``offset``, and ``token_ids`` as
    little-endian unsigned 32-bit integers.

    A null or empty text produces only the end token. Every row is packed, even if its ``doc_id``
    is null or duplicated, and other columns are ignored. Rows are hash-partitioned and sorted by
    value, so task retries produce the same sequences.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    num_partitions = count_bytes(documents, "text") // batch_bytes + 1
    pack_fn = partial(
        _pack_partition, read_tokenizer(tokenizer_path), packing, batch_bytes
    )
    partitioned = texts.repartition(
        num_partitions, "doc_id", "text"
    ).sortWithinPartitions("doc_id", "text")
    return partitioned.mapInArrow(pack_fn, _PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Return each sequence's ``n_tokens`` and ``token_ids``, padded to ``capacity`` with id 0.

    A sequence whose length is a power of two already has an efficient shape and is not padded.
    """
    sorted_token_ids = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_token_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
    )
    padded = F.rpad("token_ids", 4 * capacity, F.lit(b"\0"))
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(padded),
    )


def karmarkar_karp_partition(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_bins`` bins and return each bin's load and item indices.

    Every item starts in its own partition. The two most imbalanced partitions are repeatedly
    merged, pairing the fullest bins of one with the emptiest of the other. Each partition is a
    heap of its non-empty bins, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, bins = heappop(partitions)
        _, _, other_max_load, other_bins = heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort()
        for i in reversed(range(len(bins) + len(other_bins) - num_bins)):
            load, items = heappop(bins)
            items.extend(other_bins[i][1])
            other_bins[i] = (load + other_bins[i][0], items)
        for other_bin in other_bins:
            heappush(bins, other_bin)
        max_load = max(max_load, other_max_load, max(other_bins)[0])
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heappush(partitions, (min_load - max_load, tiebreaker, max_load, bins))
    return partitions[0][-1] if partitions else []


def _pack_partition(
    tokenizer: str,
    packing: PackingConfig,
    batch_bytes: int,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    sequence_id = TaskContext.get().partitionId() << 32
    # A partition holds about one batch. The headroom avoids a tiny second batch if it runs over.
    for batch in _rebatch_by_size(rows, batch_bytes * 3 // 2):
        encoder = encoder or Encoder(tokenizer)
        end_token = np.array([packing.end_id], "<u4")
        token_ids = [
            np.append(encoder.encode(text), end_token)
            for text in batch["text"].to_pylist()
        ]
        doc_indices = []
        piece_metadata = []
        piece_tokens = []
        for pieces in packing.arrange([len(ids) for ids in token_ids]):
            offset = 0
            for doc_index, start, length in pieces:
                doc_indices.append(doc_index)
                piece_metadata.append(
                    (start, length, len(token_ids[doc_index]), sequence_id, offset)
                )
                piece_tokens.append(
                    token_ids[doc_index][start : start + length].tobytes()
                )
                offset += length
            sequence_id += 1
        columns = [
            batch["doc_id"].take(doc_indices),
            *np.array(piece_metadata).T,
            piece_tokens,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", *_PIECE_NUMERIC_COLUMNS, "token_ids"]
        )


def _rebatch_by_size(
    rows: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in rows:
        for row_slice in iter_text_slices(batch["text"]):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
