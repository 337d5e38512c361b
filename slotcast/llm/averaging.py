"""Average the sparse deltas that many tasks produce for one large parameter vector.

Deltas are shuffled in blocks, with one row per task and changed block. Each block's rows are
streamed into a running sum, so memory use is independent of the number of tasks and the result is
no larger than the vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SIZE = 1 << 13
DELTA_SCHEMA = "block bigint, steps double, changes binary"
# Float16 rounding error is far below gradient noise. Runs of zeros compress in the shuffle.
_WIRE_TYPE = np.dtype("<f2")


def pack_deltas(
    deltas: np.ndarray, steps: float, first_block: int = 0
) -> pa.RecordBatch:
    """Serialize a task's ``deltas`` from ``steps`` training steps as one row per changed block."""
    blocks = np.pad(deltas, (0, -len(deltas) % BLOCK_SIZE)).reshape(-1, BLOCK_SIZE)
    changed_blocks = np.flatnonzero(blocks.any(axis=1))
    packed = [blocks[block].astype(_WIRE_TYPE).tobytes() for block in changed_blocks]
    return pa.record_batch(
        {
            "block": first_block + changed_blocks,
            "steps": np.full(len(changed_blocks), float(steps)),
            "changes": pa.array(packed, pa.binary()),
        }
    )


def average_deltas(deltas_df: DataFrame) -> DataFrame:
    """Average each parameter's delta over the tasks that changed it, weighted by step count."""
    return deltas_df.groupBy("block").applyInArrow(_average_block, DELTA_SCHEMA)


def apply_deltas(parameters: np.ndarray, deltas: pa.Table) -> None:
    """Add ``deltas`` to ``parameters`` in place."""
    for block, _, values in _unpack_deltas(deltas):
        block_params = parameters[block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE]
        block_params += values[: len(block_params)]


def _unpack_deltas(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, float, np.ndarray]]:
    for block, steps, packed in zip(rows["block"], rows["steps"], rows["changes"]):
        values = np.frombuffer(packed.as_py(), _WIRE_TYPE).astype(np.float32)
        yield block.as_py(), steps.as_py(), values


def _average_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    (sums, weights), num_tasks, total_steps = np.zeros((2, BLOCK_SIZE)), 0, 0.0
    for batch in batches:
        for block, steps, values in _unpack_deltas(batch):
            sums += steps * values
            weights += steps * (values != 0)
            num_tasks = num_tasks + 1
            total_steps = total_steps + steps
    yield pack_deltas(sums / np.maximum(weights, 1), total_steps / num_tasks, block)
