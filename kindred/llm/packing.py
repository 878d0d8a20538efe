"""Pack documents into training sequences with multiple context lengths.

Short documents do not benefit from a long context, which makes attention more expensive. Each document is
therefore assigned to the smallest tier that fits it. Tiers are packed separately, leftover space is filled
from the shorter tiers, and sequences of similar cost are batched into steps (based on Yao et al., 2025).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import batched, count, groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kindred.llm.arrays import slice_batches
from kindred.llm.documents import row_key, select_texts, use_small_batches
from kindred.llm.tokenizer import Encoder, Vocabulary

TIERS = (512, 2048, 4096)

# Per-row overhead added to the text size, so that a pool of empty texts is still bounded.
ROW_BYTES = 256

# Sequence and step IDs store the pool ID in the high bits and a per-pool counter in the low bits.
POOL_SHIFT = 32

# Maximum number of pools a task packs sequentially. Avoids tiny shuffle partitions on a large corpus.
POOLS_PER_TASK = 64

PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("tier", pa.int64()), ("step_id", pa.int64()), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 32_768,
    pool_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return one row per document piece, with its sequence position and token `ids` as little-endian uint32.

    A piece covers `length` tokens from `start` in its document, which has `doc_tokens` tokens including `end_id`.
    `offset` is its position in the sequence. A step contains `step_tokens` tokens in sequences of one `tier`.

    Documents are hash-partitioned into pools of about `pool_bytes` (the only shuffle), and each pool is
    encoded and packed independently. All sequences and steps are full except the last in each pool.
    The result does not depend on how `docs` is partitioned.

    Null or empty text encodes to just `end_id`. Long text is split into full sequences plus a remainder. Every
    row is packed, including duplicates and rows with a null ID. Empty input produces empty output.
    """
    tiers = sorted(set(tiers), reverse=True)
    if not tiers or tiers[-1] < 1 or any(step_tokens % tier for tier in tiers):
        raise ValueError("Tiers are positive sizes that divide the tokens of a step")
    use_small_batches(docs.sparkSession)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, chunks in groupby(
            _split_by_pool(slice_batches(batches)),
            key=lambda chunk: chunk["pool"][0].as_py(),
        ):
            sequence_ids = count(pool << POOL_SHIFT)
            step_ids = count(pool << POOL_SHIFT)
            for doc_ids, token_ids in _encode_pool(
                chunks, vocabulary.load(Encoder), end_id, 2 * pool_bytes
            ):
                for tier, step in plan_steps(
                    [len(ids) for ids in token_ids], tiers, step_tokens
                ):
                    yield _build_step_batch(
                        doc_ids,
                        token_ids,
                        zip(step, sequence_ids),
                        tier,
                        next(step_ids),
                    )

    n_bytes = (
        select_texts(docs).select(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0]
        or 1
    )
    n_pools = ceil(n_bytes / pool_bytes)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = ceil(n_pools / min(max(n_pools // n_partitions, 1), POOLS_PER_TASK))
    pooled = select_texts(docs, row_key()).selectExpr(
        "*", f"CAST(pmod(row_key, {n_pools}) AS INT) AS pool"
    )
    partitioned = pooled.repartitionById(
        n_tasks, F.col("pool") % n_tasks
    ).sortWithinPartitions("pool", "row_key")
    return partitioned.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with concatenated `ids` and the piece `lengths` for its attention mask."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, length, doc_id, ids))) AS pieces"
    )
    return (
        pieces.groupBy("sequence_id", "tier", "step_id")
        .agg(sorted_pieces)
        .selectExpr(
            "* EXCEPT (pieces)",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_steps(
    lengths: list[int], tiers: Sequence[int], step_tokens: int
) -> Iterator[tuple[int, tuple]]:
    """Bin-pack documents by length into context windows and yield `(tier, windows)` per step, longest tier first."""
    pending = [Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    for tier, next_tier in pairwise([*tiers, 0]):
        pending = sorted(
            part for piece in pending for part in _split_piece(tier, piece)
        )
        n_tokens = _count_tokens(pending)
        tier_start = bisect_left(pending, (next_tier + 1,))
        pending, tier_pieces = pending[:tier_start], pending[tier_start:]
        windows = []
        while tier_pieces:
            windows.append(_fill_with_whole_pieces(tier_pieces, tier))
        windows.sort(key=_count_tokens, reverse=True)

        # Each tier emits complete steps of full windows while enough tokens remain. The shortest takes the remainder.
        windows_per_step = step_tokens // tier
        n_steps = min(ceil(len(windows) / windows_per_step), n_tokens // step_tokens)
        n_windows = n_steps * windows_per_step if next_tier else n_tokens // tier
        pending = sorted(
            pending + [piece for window in windows[n_windows:] for piece in window]
        )
        windows = windows[:n_windows] + [[] for _ in range(len(windows), n_windows)]
        for window in windows:
            window += _fill_with_whole_pieces(pending, tier - _count_tokens(window))
        for window in windows:
            window += _fill_with_split_pieces(pending, tier - _count_tokens(window))
        if pending and not next_tier:
            windows.append(_fill_with_whole_pieces(pending, tier))

        # Batch windows with similar attention cost, because the slowest device determines the step time.
        windows.sort(
            key=lambda window: (
                _count_tokens(window),
                sum(piece.length**2 for piece in window),
            ),
            reverse=True,
        )
        yield from ((tier, step) for step in batched(windows, windows_per_step))


def _split_by_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["pool"])) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, batch.num_rows])
        )


def _encode_pool(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, max_bytes: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield a pool's document IDs and token IDs in one chunk, or several if duplicate rows push it over `max_bytes`."""
    doc_ids, token_ids, buffered_bytes = [], [], 0
    for batch in batches:
        flat_ids, offsets = encoder.encode_with_end(batch["text"], end_id)
        doc_ids += batch["doc_id"].to_pylist()
        token_ids += np.split(flat_ids.astype("<u4", copy=False), offsets[1:-1])
        buffered_bytes += batch["text"].nbytes + ROW_BYTES * batch.num_rows
        if buffered_bytes > max_bytes:
            yield doc_ids, token_ids
            doc_ids, token_ids, buffered_bytes = [], [], 0
    yield doc_ids, token_ids


def _build_step_batch(
    doc_ids: list,
    token_ids: list[np.ndarray],
    windows: Iterator[tuple[list[Piece], int]],
    tier: int,
    step_id: int,
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in windows:
        offset = 0
        for length, index, start in window:
            metadata = (doc_ids[index], start, length, len(token_ids[index]))
            ids = token_ids[index][start:][:length]
            rows.append((*metadata, sequence_id, offset, tier, step_id, ids.tobytes()))
            offset += length
    return pa.record_batch(list(zip(*rows)), PIECE_SCHEMA)


def _count_tokens(pieces: Sequence[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _split_piece(max_length: int, piece: Piece) -> list[Piece]:
    length, doc_index, start = piece
    return [
        Piece(min(max_length, length - pos), doc_index, start + pos)
        for pos in range(0, length, max_length)
    ]


def _fill_with_whole_pieces(pending: list[Piece], capacity: int) -> list[Piece]:
    """Greedily pop the longest pending piece that fits the remaining capacity, until none fits."""
    selected = []
    while n_fitting := bisect_left(pending, (capacity + 1,)):
        selected.append(pending.pop(n_fitting - 1))
        capacity -= selected[-1].length
    return selected


def _fill_with_split_pieces(pending: list[Piece], capacity: int) -> list[Piece]:
    """Take exactly `capacity` tokens if available, using the shortest pieces first to minimize context loss."""
    selected = []
    while capacity and pending:
        length, doc_index, start = pending.pop(0)
        if length > capacity:
            insort(pending, Piece(length - capacity, doc_index, start + capacity))
        selected.append(Piece(min(length, capacity), doc_index, start))
        capacity -= selected[-1].length
    return selected
