"""Pack documents into training sequences of several context sizes.

This follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is routed to the
smallest tier that fits it, so short documents avoid the attention cost of long contexts. Tiers are
packed from longest to shortest, and each tier's gaps are filled from the shorter tiers. Sequences
with similar attention cost are then grouped into steps to balance the load across devices.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.batches import map_text_partitions
from freightmart.llm.tokens import TOKEN_ID_DTYPE, Encoder
from freightmart.operators.keys import add_row_numbers
from freightmart.sources.scratch import materialize

TIERS = (512, 1024, 2048)
# Limits on the pool that a task packs at once. Each pool yields at most one padded sequence.
POOL_TOKENS = 2_000_000
POOL_DOCUMENTS = 50_000
# Bytes of text encoded per batch. The token ids and their copies take many times more memory.
_SLICE_BYTES = 2**20
# Each task assigns row and sequence ids from its own range, which is this many bits wide.
_TASK_BITS = 32
_NUMERIC_COLUMNS = (
    "doc_id",
    "row_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
)


class Packing(NamedTuple):
    """A packed corpus.

    `pieces` has one row per document span in a sequence: `doc_id`; `row_id`, which distinguishes
    duplicate rows; `start` and `length` within the document's `doc_tokens`; `sequence_id`, the
    `offset` in that sequence and its `tier`; and the token `ids` as little-endian uint32 values.

    `sequences` has each sequence's `tier`, `n_tokens`, `attention_cost`, `step_id` and `device`.
    """

    pieces: DataFrame
    sequences: DataFrame


class Piece(NamedTuple):
    """A contiguous token span of one document in a pool. Pieces sort by length."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.length - length, self.document, self.start + length)
        return self._replace(length=length), remainder


@dataclass
class Window:
    """A context window that is being filled with pieces."""

    tier: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        return self.tier - self.used

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    separator_id: int,
    tiers: Sequence[int] = TIERS,
    devices: int = 8,
    pool_tokens: int = POOL_TOKENS,
) -> Packing:
    """Pack each row's token ids, followed by `separator_id`, into sequences of the `tiers` sizes.

    Each task packs its own partition one pool at a time, so tokens are never shuffled and the
    input order is preserved at pool granularity. Steps are balanced across tasks.

    Null or empty text yields only the separator. Text longer than the largest tier is split.
    Duplicate rows and rows with a null id are packed like any other, ties go to the earlier row,
    and empty input returns no rows.
    """
    if not tiers or min(tiers) < 1 or devices < 1:
        raise ValueError(
            "Packing needs at least one tier and one device, of positive size."
        )
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        first_id = TaskContext.get().partitionId() << _TASK_BITS
        row_ids = count(first_id)
        sequence_ids = count(first_id)
        encoded = (
            _Document(doc_id, next(row_ids), token_ids)
            for batch in batches
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(),
                _append_separators(
                    broadcast_encoder.value.encode(batch["text"]), separator_id
                ),
            )
        )
        for pool in _iter_pools(encoded, pool_tokens):
            windows = pack_pool([len(document.ids) for document in pool], tiers)
            yield _build_piece_columns(pool, windows, sequence_ids)

    schema = ", ".join(f"`{name}` bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    # Materialize the result, since a recomputed task may read its rows in a different order.
    pieces = materialize(
        map_text_partitions(texts, pack_partition, schema, _SLICE_BYTES)
    )
    return Packing(pieces, balance_steps(pieces, devices))


def balance_steps(pieces: DataFrame, devices: int) -> DataFrame:
    """Assign sequences of the same tier and similar attention cost to the devices of each step.

    Attention does not cross piece boundaries, so its cost is the sum of squared piece lengths.
    Only the last step of each tier can leave devices idle.
    """
    sequences = pieces.groupBy("sequence_id", "tier").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sum(length * length) AS attention_cost"),
    )
    ranked = add_row_numbers(sequences, "rank", "tier", "attention_cost", "sequence_id")
    tier_stats = ranked.groupBy("tier").agg(
        F.min("rank").alias("first_rank"), F.ceil(F.count("*") / devices).alias("steps")
    )
    tier_offsets = tier_stats.selectExpr(
        "*", "sum(steps) OVER (ORDER BY tier) - steps AS first_step"
    )
    return ranked.join(F.broadcast(tier_offsets), "tier").selectExpr(
        *sequences.columns,
        f"first_step + (rank - first_rank) div {devices} AS step_id",
        f"int((rank - first_rank) % {devices}) AS device",
    )


def pack_pool(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack documents of the given lengths into windows, leaving at most one partially filled."""
    pending = [Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    tiers_desc = sorted(set(tiers), reverse=True)
    packed = []
    for tier, next_tier in zip(tiers_desc, [*tiers_desc[1:], 0]):
        candidates = sorted(
            part for piece in pending for part in _split_piece(piece, tier)
        )
        tier_pieces = [piece for piece in candidates if piece.length > next_tier]
        pending = [piece for piece in candidates if piece.length <= next_tier]
        packed += _fill_gaps(_best_fit_decreasing(tier_pieces, tier), pending)
    # Any pending pieces are left over from a single unpacked window, so they fit into one.
    return packed + _best_fit_decreasing(pending, tiers_desc[-1])


def _split_piece(piece: Piece, tier: int) -> Iterator[Piece]:
    while piece.length > tier:
        head, piece = piece.cut(tier)
        yield head
    yield piece


def _best_fit_decreasing(sorted_pieces: list[Piece], tier: int) -> list[Window]:
    """Place each piece, longest first, in the window where it leaves the smallest gap."""
    windows: list[Window] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index < len(gaps):
            _, window_index = gaps.pop(gap_index)
        else:
            window_index = len(windows)
            windows.append(Window(tier))
        windows[window_index].add(piece)
        if windows[window_index].gap:
            insort(gaps, (windows[window_index].gap, window_index))
    return windows


def _fill_gaps(windows: list[Window], filler_pieces: list[Piece]) -> list[Window]:
    """Fill the gaps in `windows` from `filler_pieces`, which is mutated and stays sorted.

    Whole pieces are preferred, and at most one piece is split per window. When the filler pieces
    run out, the emptiest window is unpacked to supply more.
    """
    windows = sorted(windows, key=lambda window: window.gap)
    index = 0
    while index < len(windows):
        window = windows[index]
        if window.gap and filler_pieces:
            window.add(_pop_best_fit(filler_pieces, window.gap))
        elif window.gap and window is not windows[-1]:
            filler_pieces += sorted(windows.pop().pieces)
        else:
            index += 1
    return windows


def _pop_best_fit(sorted_pieces: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits `gap`. If none fits, split `gap` tokens off the shortest."""
    num_fitting = bisect_left(sorted_pieces, (gap + 1,))
    if num_fitting:
        return sorted_pieces.pop(num_fitting - 1)
    head, sorted_pieces[0] = sorted_pieces[0].cut(gap)
    return head


class _Document(NamedTuple):
    doc_id: int | None
    row_id: int
    ids: np.ndarray


def _append_separators(token_ids: pa.ListArray, separator_id: int) -> list[np.ndarray]:
    ends = token_ids.offsets.to_numpy()[1:]
    flat_ids = np.insert(
        token_ids.values.to_numpy().astype(TOKEN_ID_DTYPE), ends, separator_id
    )
    return np.split(flat_ids, ends[:-1] + np.arange(1, len(ends)))


def _iter_pools(
    documents: Iterable[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= pool_tokens or len(pool) == POOL_DOCUMENTS:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _build_piece_columns(
    pool: list[_Document], windows: list[Window], sequence_ids: Iterator[int]
) -> dict:
    rows, token_bytes = [], []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for length, doc_index, start in window.pieces:
            doc_id, row_id, token_ids = pool[doc_index]
            rows.append(
                (
                    doc_id,
                    row_id,
                    start,
                    length,
                    len(token_ids),
                    sequence_id,
                    offset,
                    window.tier,
                )
            )
            token_bytes.append(token_ids[start : start + length].tobytes())
            offset += length
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_NUMERIC_COLUMNS, zip(*rows))
    }
    return columns | {"ids": pa.array(token_bytes, pa.binary())}
