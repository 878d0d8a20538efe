"""NumPy kernels that run inside the task processing a `PackedResiduals` block.

A kernel takes the block's residuals, in stored order, and a matrix with one vector per residual.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from kindred.plans.packing import unpack_table, pack_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "entries binary"
PAGE_SCHEMA = "ids binary, vectors binary"


class BlockState:
    """An unpacked block and the vectors collected so far for the ids in its `key` column."""

    def __init__(self, cell: pa.BinaryScalar, key: str, vector_size: int):
        self.entries = unpack_table(cell)
        self.codes, self.ids = pd.factorize(self.entries[key].to_numpy(), sort=True)
        self.vectors, self.is_found = np.zeros((len(self.ids), vector_size)), np.zeros(
            len(self.ids), bool
        )

    def pick(self, page_ids: np.ndarray, vectors: np.ndarray) -> None:
        positions = np.searchsorted(page_ids, self.ids, "right") - 1
        is_match = page_ids[positions] == self.ids
        self.vectors[is_match], self.is_found[is_match] = (
            vectors[positions[is_match]],
            True,
        )


def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if non_empty := [batch for batch in batches if len(batch)]:
        yield pa.record_batch(
            {"entries": [pack_table(pa.Table.from_batches(non_empty))]}
        )


def pack_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's `id` and `vector` columns into a single row, sorted by id."""
    if non_empty := [batch for batch in batches if len(batch)]:
        table = pa.Table.from_batches(non_empty).sort_by("id")
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy()
        yield pa.record_batch({"ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def as_map_function(kernel: Callable, key: str) -> Callable:
    """Wrap `kernel` for `mapInArrow` on (page, block) rows. It gets the residuals whose `key` is in the task's pages."""

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, BlockState] = {}
        for batch in batches:
            for row, block_id in enumerate(batch["number"].to_pylist()):
                ids = np.frombuffer(batch["ids"][row].as_buffer(), np.int64)
                vectors = np.frombuffer(batch["vectors"][row].as_buffer()).reshape(
                    len(ids), -1
                )
                if block_id not in blocks:
                    blocks[block_id] = BlockState(
                        batch["entries"][row], key, vectors.shape[1]
                    )
                blocks[block_id].pick(ids, vectors)
        for block in blocks.values():
            if (is_found := block.is_found[block.codes]).any():
                yield pa.record_batch(
                    kernel(
                        block.entries.filter(is_found),
                        block.vectors[block.codes[is_found]],
                    )
                )

    return reduce_blocks


def without_bias(entries: pa.Table, biases: np.ndarray) -> dict:
    residuals = pa.array(entries["residual"].to_numpy() - biases[:, 0])
    return {
        "entries": [
            pack_table(
                entries.drop_columns("residual").append_column("residual", residuals)
            )
        ]
    }


def ridge_step(
    entries: pa.Table,
    vectors: np.ndarray,
    key: str,
    regularization: float,
    is_range: bool,
) -> dict:
    """Solve each `key` into `axis_<i>`, or return its normal equations in `cell_<i>_<j>` if they may be partial.

    When `is_range` is true, only the block's first and last ids can have ratings in other tasks.
    """
    codes, ids = pd.factorize(entries[key].to_numpy())
    rank = vectors.shape[1]
    terms = [*np.ascontiguousarray(vectors.T), entries["residual"].to_numpy()]
    cells = {
        (i, j): np.bincount(codes, terms[i] * terms[j])
        for i in range(rank)
        for j in range(i, rank + 1)
    }
    for axis in range(rank):
        cells[axis, axis] += regularization * np.bincount(codes)

    is_complete = (ids != ids[0]) & (ids != ids[-1]) & is_range
    matrix_rows = [
        [cells[min(i, j), max(i, j)][is_complete] for j in range(rank + 1)]
        for i in range(rank)
    ]
    systems = np.moveaxis(np.array(matrix_rows), 2, 0)
    solutions = np.zeros((rank, len(ids)))
    solutions[:, is_complete] = np.linalg.solve(
        systems[..., :rank], systems[..., rank:]
    )[..., 0].T
    columns = {key: ids} | {
        f"axis_{axis}": pa.array(solutions[axis], mask=~is_complete)
        for axis in range(rank)
    }
    return columns | {
        f"cell_{i}_{j}": pa.array(sums, mask=is_complete)
        for (i, j), sums in cells.items()
    }
