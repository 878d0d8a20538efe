import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kindred.llm import queries, varbyte
from kindred.llm.arrays import lengths_to_offsets
from kindred.llm.token_files import (
    arrow_address,
    decode_block,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    vocabulary_path,
)

ROWS = make_edge_case_rows() + [
    (1000 - 7 * seed, generate_text(seed, 400)) for seed in range(100)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        create_documents_df(spark, ROWS).coalesce(3),
        vocabulary_path(),
        2,
        str(path),
        file_tokens=30_000,
    )
    return path


@pytest.fixture(scope="module")
def in_order():
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    return [(row[0], [*reference_token_ids(row[1]), 2]) for row in sorted_rows]


def test_varbyte_encodes_expected_bytes():
    control, _, data, _ = varbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0xFF]), np.array([0, 5])
    )
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [*range(1, 11), 0xFF, 0, 0, 0]


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)), min_size=1))
def test_varbyte_decodes_sequences_in_bulk_and_individually(sequences):
    lengths = np.array([len(seq) for seq in sequences])
    values = [value for seq in sequences for value in seq]
    control, control_offsets, data, data_offsets = varbyte.encode(
        np.array(values, np.uint32), lengths_to_offsets(lengths)
    )
    assert varbyte.decode(control, data, lengths).tolist() == values
    assert (
        varbyte.decode(
            control[control_offsets[-2] :], data[data_offsets[-2] :], lengths[-1:]
        ).tolist()
        == sequences[-1]
    )


def test_documents_round_trip_in_doc_id_order(spark, folder, in_order):
    # Temporary files left by a failed task must be ignored.
    (folder / "tokens" / "part-0000000-lost.tmp").write_bytes(b"half a block")
    stored_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == in_order
    assert [row.n_tokens for row in stored_rows] == [len(ids) for _, ids in in_order]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(ids) for _, ids in in_order[:-1]), initial=0)
    )


def test_files_are_compact_and_readable_without_spark(folder, in_order):
    all_tokens = [token for _, ids in in_order for token in ids]
    rank_to_id = pq.read_table(folder / "ranks").sort_by("rank")["token_id"].to_numpy()
    counts = Counter(all_tokens)
    assert rank_to_id.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )

    blocks = pq.read_table(folder / "blocks").sort_by("start").to_pylist()
    decoded_tokens = []
    for block in blocks:
        content = (folder / "tokens" / block["file"]).read_bytes()[block["position"] :][
            : block["n_bytes"]
        ]
        decoded_tokens += decode_block(content, rank_to_id)[2].tolist()
    assert decoded_tokens == all_tokens
    assert len({block["file"] for block in blocks}) > 3
    assert sum(block["n_bytes"] for block in blocks) < 1.5 * len(all_tokens)


def test_write_raises_if_output_directory_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), vocabulary_path(), 2, str(folder)
        )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), vocabulary_path(), 2, str(tmp_path / "out")
    )
    assert read_token_files(spark, str(tmp_path / "out")).isEmpty()


def test_corpus_checksums_match_tokenizers_library(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_hadoop_uris_are_converted_for_pyarrow_or_rejected():
    uris = ["s3a://bucket/a", "s3n://bucket/a", "hdfs://host:8020/s3a:", "file:/a"]
    assert list(map(arrow_address, uris)) == [
        "s3://bucket/a",
        "s3://bucket/a",
        *uris[2:],
    ]
    with pytest.raises(ValueError, match="PyArrow"):
        arrow_address("ftp://host/a")
