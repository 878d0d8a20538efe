"""Store token ids in compact binary files that a trainer can read without Spark.

Token ids are replaced by their frequency rank in the corpus (most frequent first), so that most need only
one data byte in the `varbyte` encoding. The output folder contains:

    ranks/    Parquet: `rank`, `token_id` and `frequency`
    tokens/   binary files of blocks, sorted by ascending `doc_id`
    blocks/   Parquet block index: each block's location, `doc_id` range and global token offset

Block layout (little-endian): the document count, document ids and per-document token counts (all int64),
one validity byte per document (1 if its id is not null), the control bytes, and the data bytes.

Each task attempt writes a uniquely named file. `blocks/` is written last and lists only files from
successful attempts, so a lost executor can only leave behind orphaned files that readers never open.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import varbyte
from kindred.llm.arrays import as_binary, from_binary, lengths_to_offsets, slice_batches
from kindred.llm.documents import select_texts, use_small_batches
from kindred.llm.tokenizer import Encoder, Vocabulary
from kindred.plans.ranking import running_totals
from kindred.plans.scratch import materialize, scratch_scope
from kindred.sources.files import SharedPath

# Target and minimum tokens per file. Files may shrink to the minimum so that every task has work.
FILE_TOKENS = 500_000_000
SMALLEST_FILE_TOKENS = 1_000_000

ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")

BLOCK_SCHEMA = """part long, position long, file string, n_bytes long, first_doc_id long, last_doc_id long,
                  n_docs long, n_tokens long"""


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    folder: str,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each text in full, append `end_id`, and write files of up to about `file_tokens` tokens.

    `folder` must not exist yet and must be on a file system that all executors can reach through PyArrow.
    Texts are tokenized once, and only compressed bytes are shuffled. A null or empty text produces just
    `end_id`. Every row is written: null ids sort first, and duplicate ids are ordered by length and content.
    Empty input produces no token files.
    """
    spark = docs.sparkSession
    if SharedPath(spark, folder).exists():
        raise FileExistsError(folder)
    use_small_batches(spark)
    vocabulary = Vocabulary(spark, tokenizer_path)
    tokens_uri = _resolve_token_folder(spark, folder)
    vocab_size = max(end_id, *vocabulary.load(Encoder).library.get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with scratch_scope(spark):
        encoded = materialize(
            _encode_documents(docs, vocabulary, end_id, id_dtype), compression="zstd"
        )
        ranks = _rank_ids_by_frequency(encoded, id_dtype, vocab_size)
        spark.createDataFrame(ranks).write.parquet(f"{folder}/ranks")
        id_to_rank = np.zeros(vocab_size, np.uint32)
        id_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

        n_tokens = int(ranks["frequency"].to_numpy().sum())
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_files = max(
            1,
            ceil(n_tokens / file_tokens),
            min(n_tasks, n_tokens // SMALLEST_FILE_TOKENS),
        )
        compressed = _compress_tokens(
            encoded, id_dtype, id_to_rank, _compute_file_boundaries(encoded, n_files)
        )
        sorted_docs = compressed.repartitionById(n_files, "part").sortWithinPartitions(
            "doc_id", "n_tokens", "data"
        )
        blocks = materialize(_write_blocks(sorted_docs, tokens_uri))
        with_totals = running_totals(blocks, [], ["part", "position"], "n_tokens")
        with_totals.selectExpr(
            *blocks.columns, "running_total - n_tokens AS start"
        ).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's token `ids` (little-endian uint32), token count and global `start` offset."""
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")
    tokens_uri = _resolve_token_folder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(tokens_uri)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{block['file']}") as file:
                doc_ids, lengths, ids = decode_block(
                    file.read_at(block["n_bytes"], block["position"]), rank_to_id
                )
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": doc_ids,
                "start": block["start"] + offsets[:-1],
                "n_tokens": lengths,
            }
            yield pa.record_batch(columns | {"ids": as_binary(ids, offsets)})

    blocks = spark.read.parquet(f"{folder}/blocks")
    n_files = blocks.selectExpr("nvl(max(part), 0) + 1").first()[0]
    blocks_by_file = blocks.repartitionById(n_files, F.col("part").cast("int"))
    return blocks_by_file.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_block(
    block: bytes, rank_to_id: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, per-document token counts and concatenated token ids."""
    n_docs = int.from_bytes(block[:8], "little")
    doc_ids, lengths = np.frombuffer(block, "<i8", 2 * n_docs, 8).reshape(2, n_docs)
    split_points = [n_docs, n_docs + varbyte.n_groups(lengths).sum()]
    has_id, control, data = np.split(
        np.frombuffer(block, np.uint8, offset=8 + 16 * n_docs), split_points
    )
    return (
        pa.array(doc_ids, mask=has_id == 0),
        lengths,
        rank_to_id.take(varbyte.decode(control, data, lengths)),
    )


def arrow_address(address: str) -> str:
    """Convert a fully qualified Hadoop URI to a PyArrow URI. Raise ValueError if the scheme is unsupported."""
    address = re.sub("^s3[an]:", "s3:", address)
    if address.partition(":")[0] not in ARROW_SCHEMES:
        raise ValueError(
            f"Token files need a file system that PyArrow knows, which {address} is not on"
        )
    return address


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = vocabulary.load(Encoder).encode_with_end(
                batch["text"], end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": as_binary(ids.astype(id_dtype), offsets),
                }
            )

    return select_texts(docs).mapInArrow(encode_partition, "doc_id long, ids binary")


def _rank_ids_by_frequency(
    encoded: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> pa.Table:
    """Rank observed token ids by descending frequency, then by id. Collects at most one row per vocabulary entry."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_tokens, "token_id long, frequency long"
    )
    frequencies = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("frequency").alias("frequency"))
        .toArrow()
    )
    ranked = frequencies.sort_by(
        [("frequency", "descending"), ("token_id", "ascending")]
    )
    return ranked.add_column(0, "rank", pa.array(np.arange(ranked.num_rows)))


def _compute_file_boundaries(encoded: DataFrame, n_files: int) -> np.ndarray:
    """Return the inclusive upper `doc_id` bound of every file except the last."""
    if n_files == 1:
        return np.empty(0, np.int64)
    quantiles_sql = f"CAST(split('{','.join(str(i / n_files) for i in range(1, n_files))}', ',') AS array<double>)"
    boundaries = encoded.selectExpr(
        f"percentile_approx(doc_id, {quantiles_sql}, {10 * n_files})"
    ).first()[0]
    return np.array(boundaries or [], np.int64)


def _compress_tokens(
    encoded: DataFrame,
    id_dtype: np.dtype,
    id_to_rank: np.ndarray,
    boundaries: np.ndarray,
) -> DataFrame:
    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, offsets = from_binary(batch["ids"], id_dtype)
            control, control_offsets, data, data_offsets = varbyte.encode(
                id_to_rank.take(ids), offsets
            )
            partition_ids = np.searchsorted(
                boundaries, batch["doc_id"].fill_null(np.iinfo(np.int64).min)
            )
            columns = {
                "part": partition_ids.astype(np.int32),
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                columns
                | {
                    "control": as_binary(control, control_offsets),
                    "data": as_binary(data, data_offsets),
                }
            )

    return encoded.mapInArrow(
        compress_partition,
        "part int, doc_id long, n_tokens long, control binary, data binary",
    )


def _write_blocks(sorted_docs: DataFrame, tokens_uri: str) -> DataFrame:
    """Write each partition to a file and return one metadata row per block."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = slice_batches(batches, "data")
        first_block = next(blocks, None)
        if first_block is None:
            return
        file_system, path = FileSystem.from_uri(tokens_uri)
        file_system.create_dir(path)
        part = first_block["part"][0].as_py()
        name = f"part-{part:07d}-{uuid.uuid4().hex}.bin"
        with file_system.open_output_stream(f"{path}/{name}") as file:
            for block in chain([first_block], blocks):
                doc_ids, lengths, position = (
                    block["doc_id"],
                    block["n_tokens"].to_numpy(),
                    file.tell(),
                )
                file.write(
                    np.concatenate(
                        [[len(block)], doc_ids.fill_null(0), lengths]
                    ).astype("<i8")
                )
                file.write(np.asarray(doc_ids.is_valid(), np.uint8))
                for section in ("control", "data"):
                    file.write(from_binary(block[section], np.uint8)[0])
                location = {
                    "part": [part],
                    "position": [position],
                    "file": [name],
                    "n_bytes": [file.tell() - position],
                }
                doc_stats = {
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "n_docs": [len(block)],
                }
                yield pa.record_batch(
                    location | doc_stats | {"n_tokens": [lengths.sum()]}
                )

    return sorted_docs.mapInArrow(write_partition, BLOCK_SCHEMA)


def _resolve_token_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `tokens/`, so that tasks resolve the same location as Spark."""
    path = SharedPath(spark, f"{folder}/tokens")
    return arrow_address(
        path.file_system.makeQualified(path.hadoop_path).toUri().toASCIIString()
    )
