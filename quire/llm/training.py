"""Training shared by the corpus classifiers: sums over parts of a training set, Adam and the logistic function."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Numbers of one array that are added up together.
PIECE = 1 << 16


def packed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed.

    Rows of sparse or repetitive arrays stay small in memory this way, and a shuffle can tell how much its tasks will hold.
    """
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.float64) -> np.ndarray:
    """The array of numbers of one ``kind`` that ``packed`` made ``data`` of."""
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return np.frombuffer(stream.read(), kind)


def _added(pieces: pa.Table) -> pa.Table:
    """The sum of one piece over all tasks, in the order of the tasks."""
    total = sum(unpacked(x) for x in pieces.sort_by("task")["sums"].to_pylist())
    return pa.table([pieces["name"].slice(0, 1), pieces["start"].slice(0, 1), pa.array([packed(total)], pa.binary())],
                    names=["name", "start", "sums"])


def summed(parts: DataFrame, work: Callable[[dict], dict[str, np.ndarray]],
           shapes: dict[str, tuple[int, ...]]) -> dict[str, np.ndarray]:
    """The sums over all rows of the arrays that ``work`` makes of each row.

    Every task adds up its own rows and sends the sums in pieces, which other tasks add up.  So the driver gets one
    array of each shape, however many rows there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for i in range(batch.num_rows):
                for name, values in work({c: batch.column(c)[i].as_py() for c in batch.schema.names}).items():
                    if name in totals:
                        totals[name] += values
                    else:
                        totals[name] = values
        task = TaskContext.get().partitionId()
        for name, values in totals.items():
            values = values.reshape(-1)
            for start in range(0, len(values), PIECE):
                piece = values[start:start + PIECE]
                if piece.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([start]), pa.array([task]),
                         pa.array([packed(piece.astype(np.float64))], pa.binary())],
                        names=["name", "start", "task", "sums"])

    out = {name: np.zeros(int(np.prod(shape))) for name, shape in shapes.items()}
    pieces = parts.mapInArrow(run, "name string, start long, task long, sums binary").groupBy(
        "name", "start").applyInArrow(_added, "name string, start long, sums binary")
    for row in pieces.toLocalIterator():
        piece = unpacked(row["sums"])
        out[row["name"]][row["start"]:row["start"] + len(piece)] = piece
    return {name: values.reshape(shapes[name]) for name, values in out.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Adam:
    """Updates a dictionary of arrays in place from gradients of the same names."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            first, second = self.first[name], self.second[name]
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            scale = np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            self.weights[name] -= (self.rate * scale * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
