"""Best-fit packing of documents into training sequences.

Only documents longer than a sequence are split. The pieces are then packed by best-fit decreasing,
with a segment tree over the remaining capacities (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The three steps are `tokenize_and_split`, `pack_pieces` and `assemble_sequences`.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    offsets_to_row_indices,
)
from stallbook.llm.corpus import select_id_and_text, temp_column_name
from stallbook.llm.tasks import map_slices, ship_package_to_workers
from stallbook.llm.tokens import worker_encoder
from stallbook.sources.scratch import stash

# Target number of pieces packed per task. Bounds task memory; a higher value barely improves the packing.
PIECES_PER_PARTITION = 65_536

# Larger slices contain more repeated words, each of which is looked up only once.
_SLICE_BYTES = 4 << 20
_ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and split those longer than `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Only a document's first piece may be shorter than `capacity`.
    `tokenizer_file` is a `tokenizers` library file and must be readable from every executor.

    A null or empty text yields one piece containing only `end_id`. Texts are never truncated.
    Duplicate rows produce duplicate pieces, and null ids are passed through.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_id_and_text(docs),
        partial(_tokenize_and_split_batch, tokenizer_file, capacity, end_id),
        schema,
        _SLICE_BYTES,
    )


def _tokenize_and_split_batch(
    tokenizer_file: str, capacity: int, end_id: int, batch: pa.RecordBatch
) -> list:
    token_ids, doc_offsets = worker_encoder(tokenizer_file).encode(batch["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(doc_offsets) + 1

    piece_offsets = counts_to_offsets((doc_lengths - 1) // capacity + 1)
    doc_indices = offsets_to_row_indices(piece_offsets)
    first_pieces = piece_offsets[:-1]
    piece_lengths = np.full(len(doc_indices), capacity)
    piece_lengths[first_pieces] = (doc_lengths - 1) % capacity + 1
    token_offsets = counts_to_offsets(piece_lengths)
    return [
        batch["doc_id"].take(doc_indices),
        np.arange(len(doc_indices)) - first_pieces[doc_indices],
        token_offsets[:-1] - token_offsets[first_pieces][doc_indices],
        piece_lengths,
        to_binary_array(token_ids, token_offsets * _ID_BYTES),
    ]


class SequenceCapacityTree:
    """Segment tree that indexes sequences by remaining capacity.

    Leaf `r` holds `r` if some sequence has exactly that capacity remaining, and 0 otherwise.
    Each internal node holds the maximum of its subtree, so every operation is O(log capacity).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_id)
        if len(self._with_room[remaining]) == 1:
            self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and remaining capacity, or None if none fits."""
        tree = self._tree
        node = 1
        required = max(length, 1)
        if tree[node] < required:
            return None
        while node < self._leaves:
            node = 2 * node if tree[2 * node] >= required else 2 * node + 1
        remaining = tree[node]
        sequence_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return sequence_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and the offset of each piece. Equal lengths are placed in input order."""
    if lengths.max(initial=0) > capacity:
        raise ValueError(
            f"A piece of {lengths.max()} tokens does not fit into sequences of {capacity}."
        )
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_sequences = SequenceCapacityTree(capacity)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[piece], offsets[piece] = sequence_id, capacity - remaining
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, lane_pieces: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, so that no sequence exceeds `capacity`.

    Only `length` is read. Other columns pass through, but any existing assignment is replaced.
    Full-length pieces are already complete sequences and skip the shuffle. The rest are hashed by
    row id, which avoids skew even if they are identical, into partitions of about `lane_pieces`
    pieces that are packed in parallel. Sequence ids are not contiguous. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    row_id_col = temp_column_name()
    partition_col = temp_column_name()
    ship_package_to_workers(spark)
    indexed = stash(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    is_full = F.col("length") == capacity

    # Full-length pieces get even sequence ids, and packed sequences get odd ones.
    full_pieces = indexed.where(is_full).withColumns(
        {"sequence_id": 2 * F.col(row_id_col), "offset": F.lit(0).cast("long")}
    )
    full_pieces = full_pieces.drop(row_id_col)
    short_pieces = indexed.where(~is_full)
    num_partitions = max(1, math.ceil(short_pieces.count() / lane_pieces))

    def pack_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(row_id_col).drop_columns([row_id_col, partition_col])
        local_ids, offsets = best_fit_decreasing(table["length"].to_numpy(), capacity)
        global_ids = 2 * (local_ids * num_partitions + key[0].as_py()) + 1
        return table.append_column("sequence_id", pa.array(global_ids)).append_column(
            "offset", pa.array(offsets)
        )

    partitioned = short_pieces.withColumn(
        partition_col, F.pmod(F.xxhash64(row_id_col), F.lit(num_partitions))
    )
    return full_pieces.unionByName(
        partitioned.groupBy(partition_col).applyInArrow(
            pack_partition, full_pieces.schema
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids`, and the `doc_ids` and `lengths` of its pieces in order.

    Trainers need the lengths to mask attention across document boundaries. Sequences are not padded.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
