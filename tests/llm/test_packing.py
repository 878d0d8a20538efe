import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kindred.llm import queries
from kindred.llm.packing import (
    POOL_SHIFT,
    TIERS,
    Piece,
    pack_documents,
    plan_steps,
    assemble_sequences,
)
from tests.llm.samples import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    vocabulary_path,
)

ROWS = make_edge_case_rows() + [
    (100 + seed, generate_text(seed, seed**2 % 700)) for seed in range(150)
]


def sequence_lengths(pieces) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_plan_steps_matches_worked_example():
    steps = list(plan_steps([21, 3, 4, 2, 1], tiers=[8, 4], step_tokens=8))
    assert steps == [
        (8, ([Piece(8, 0, 8)],)),
        (8, ([Piece(8, 0, 0)],)),
        (8, ([Piece(5, 0, 16), Piece(3, 1, 0)],)),
        (4, ([Piece(4, 2, 0)], [Piece(2, 3, 0), Piece(1, 4, 0)])),
    ]


@given(st.lists(st.integers(1, 20) | st.integers(1, 300), max_size=80))
def test_packs_each_token_once_and_fills_all_but_last_window(lengths):
    steps = list(plan_steps(lengths, tiers=[64, 32, 8], step_tokens=128))
    windows = [(size, window) for size, step in steps for window in step]
    pieces = [piece for _, window in windows for piece in window]
    packed_tokens = [
        (document, start + pos)
        for length, document, start in pieces
        for pos in range(length)
    ]
    assert sorted(packed_tokens) == [
        (document, pos)
        for document, length in enumerate(lengths)
        for pos in range(length)
    ]
    free_slots = [
        size - sum(piece.length for piece in window) for size, window in windows
    ]
    assert not any(free_slots[:-1]) and all(0 <= n_free < 8 for n_free in free_slots)
    assert all(size * len(step) == 128 for size, step in steps[:-1])


def reference_windows(
    lengths: list[int], tiers: list[int], step_tokens: int
) -> list[tuple[int, list[tuple]]]:
    """Return each window's tier and (document, position) tokens, using a naive linear-search packer."""
    pending, windows = [
        [(document, pos) for pos in range(length)]
        for document, length in enumerate(lengths)
    ], []

    def sort_key(piece: list) -> tuple:
        return len(piece), piece[0]

    def fill_without_splitting(
        window: list[list], pieces: list[list], size: int
    ) -> list[list]:
        while candidates := [
            piece for piece in pieces if sum(map(len, window)) + len(piece) <= size
        ]:
            window.append(max(candidates, key=sort_key))
            pieces.remove(window[-1])
        return window

    for size, next_size in zip(tiers, [*tiers[1:], 0]):
        pending = [
            piece[pos : pos + size]
            for piece in pending
            for pos in range(0, len(piece), size)
        ]
        n_tokens, windows_per_step, tier_windows = (
            sum(map(len, pending)),
            step_tokens // size,
            [],
        )
        tier_pieces, pending = (
            [piece for piece in pending if (len(piece) > next_size) == in_tier]
            for in_tier in (True, False)
        )
        while tier_pieces:
            tier_windows.append(fill_without_splitting([], tier_pieces, size))
        tier_windows.sort(key=lambda window: -sum(map(len, window)))
        n_windows = (
            min(-(-len(tier_windows) // windows_per_step), n_tokens // step_tokens)
            * windows_per_step
            if next_size
            else n_tokens // size
        )
        pending += sum(tier_windows[n_windows:], [])
        tier_windows = [
            sum(
                fill_without_splitting(
                    tier_windows[i] if i < len(tier_windows) else [], pending, size
                ),
                [],
            )
            for i in range(n_windows)
        ]
        for tokens in tier_windows:
            while len(tokens) < size:
                tokens.append(min(pending, key=sort_key).pop(0))
                pending = [piece for piece in pending if piece]
        windows += [(size, tokens) for tokens in tier_windows]
    return windows + [
        (tiers[-1], sum(sorted(pending, key=sort_key, reverse=True), []))
    ] * bool(pending)


@given(st.lists(st.integers(1, 20) | st.integers(1, 150), max_size=30))
def test_windows_match_reference_packer(lengths):
    windows = [
        (size, window)
        for size, step in plan_steps(lengths, [64, 32, 8], 128)
        for window in step
    ]
    actual = [
        (size, [(p.document, p.start + pos) for p in window for pos in range(p.length)])
        for size, window in windows
    ]
    assert sorted(actual) == sorted(reference_windows(lengths, [64, 32, 8], 128))


def test_packs_edge_case_rows_losslessly_regardless_of_order_and_partitioning(
    spark, configure
):
    def pack(docs_df):
        return pack_documents(
            docs_df, vocabulary_path(), 2, step_tokens=4096, pool_bytes=200_000
        )

    packed_df = pack(create_documents_df(spark, ROWS))
    pieces = packed_df.collect()
    configure({"spark.sql.shuffle.partitions": 1})
    assert Counter(pieces) == Counter(
        pack(create_documents_df(spark, ROWS[::-1]).repartition(3)).collect()
    )
    packed_tokens = Counter(
        (p.doc_id, p.start + pos, token)
        for p in pieces
        for pos, token in enumerate(unpack_token_ids(p.ids))
    )
    assert packed_tokens == Counter(
        (row[0], pos, token)
        for row in ROWS
        for pos, token in enumerate([*reference_token_ids(row[1]), 2])
    )

    lengths = sequence_lengths(pieces)
    tiers = {piece.sequence_id: piece.tier for piece in pieces}
    n_pools = len({sequence_id >> POOL_SHIFT for sequence_id in lengths})
    assert n_pools > 1 and sum(lengths[key] != tiers[key] for key in lengths) <= n_pools
    expected_sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected_sequences[piece.sequence_id] += piece.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        create_documents_df(spark, []), vocabulary_path(), 2
    ).isEmpty()


def test_rejects_tiers_that_do_not_divide_step_tokens(spark):
    with pytest.raises(ValueError, match="divide"):
        pack_documents(
            create_documents_df(spark, []), vocabulary_path(), 2, tiers=[1000]
        )


def test_packs_corpus_densely_into_balanced_steps(spark, sample_dir):
    texts = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 2], "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, sample_dir).orderBy("start").collect()
    end_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            end_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        end_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : end_offsets[piece.doc_id]]
        )
    assert end_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(length not in TIERS for length in sequence_lengths(pieces).values()) <= 1
    assert len({piece.tier for piece in pieces}) > 1
    assert sum(piece.length == piece.doc_tokens for piece in pieces) > 0.9 * len(
        ids_by_doc
    )

    attention_costs = defaultdict(Counter)
    for piece in pieces:
        attention_costs[piece.step_id][piece.sequence_id] += piece.length**2
    total_cost = sum(step.total() for step in attention_costs.values())
    assert total_cost > 0.85 * sum(
        max(step.values()) * len(step) for step in attention_costs.values()
    )
