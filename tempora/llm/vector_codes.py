"""Compression of vectors to a few bytes: one codebook entry for each part of a vector."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.steps import matrix

# Cells whose candidates one worker remembers for each part, and cells or points handled at once.
_REMEMBERED, _AT_ONCE = 50_000, 512


def learn_codebooks(rows: DataFrame, length: int, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for vectors in whole steps (see `in_steps`): an array of parts, entries and steps.

    Each vector is cut into equal parts. A part's codebook starts as that part of the
    vectors with the smallest vec_id (null ids last). In each round every part of every
    vector goes to its nearest entry, and an entry becomes the mean of its parts, rounded
    down; an entry without parts stays. Only one sum for each entry and step reaches the driver.
    """
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, since a code is one byte")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).select("steps").collect()
    size = length // parts
    codebooks = np.array([row["steps"] for row in first], np.int64).reshape(len(first), parts, size).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        added = rows.select("steps").mapInArrow(_sums(codebooks, length), "part int, entry int, count long, sums array<long>")
        totals = added.groupBy("part", "entry").agg(F.sum("count"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))))
        codebooks = codebooks.copy()
        for part, entry, count, sums in totals.collect():
            codebooks[part, entry] = [total // count for total in sums]
    return codebooks


def compress(rows: DataFrame, length: int, codebooks: np.ndarray, *columns: str) -> DataFrame:
    """The named columns of each vector with `code`, a byte for each part, and `error`.

    A byte is the number of the nearest entry, the lower one of two equally near.
    `error` is the squared distance between the vector and what `restore` gives for its code.
    """
    schema = rows.select(*columns).schema.add("code", "binary").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_nearest_parts(matrix(batch, length), codebooks))
            codes = np.stack([entries for entries, _ in found], axis=1).astype(np.uint8)
            error = pa.array(sum(distances for _, distances in found), pa.int64())
            yield pa.record_batch([*(batch[name] for name in columns), pa.array([code.tobytes() for code in codes], pa.binary()), error], schema.names)

    return rows.select(*columns, "steps").mapInArrow(encode, schema)


def restore(codes: list[bytes], codebooks: np.ndarray, scale: int = 1024) -> np.ndarray:
    """The vectors that codes stand for."""
    entries = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, len(codebooks))
    return np.concatenate([book[entries[:, part]] for part, book in enumerate(codebooks)], axis=1) / scale


def _sums(codebooks: np.ndarray, length: int):
    """Number and sum of the parts nearest to each entry, one row for each entry of a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            steps = matrix(batch, length)
            for part, (entries, _) in enumerate(_nearest_parts(steps, codebooks)):
                counts[part] += np.bincount(entries, minlength=counts.shape[1])
                np.add.at(sums[part], entries, _part(steps, part, codebooks))
        part, entry = np.nonzero(counts)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry])]
        yield pa.record_batch([*columns, pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

    return add


def _part(steps: np.ndarray, part: int, codebooks: np.ndarray) -> np.ndarray:
    size = codebooks.shape[2]
    return steps[:, part * size : (part + 1) * size]


def _nearest_parts(steps: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each part: the nearest entry of every vector, and the squared distance to it."""
    for part, book in enumerate(codebooks):
        yield cells(book.tobytes(), len(book)).nearest(_part(steps, part, codebooks))


@lru_cache(maxsize=8)
def cells(codebook: bytes, entries: int) -> Cells:
    """The grid of a codebook, kept by a worker from task to task."""
    return Cells(np.frombuffer(codebook, np.int64).reshape(entries, -1))


class Cells:
    """Finds the nearest codebook entry of points by the cell of a coarse grid in which they lie.

    An entry can be nearest to a point of a cell only if its smallest distance to the
    cell is at most the smallest of all entries' largest distances. The entries for which
    this holds are remembered for each cell, and only they are compared with its points.
    """

    def __init__(self, codebook: np.ndarray, side: int = 32):
        self.codebook, self.side = codebook, side
        self.candidates: dict[bytes, np.ndarray] = {}

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point, the lower one of two equally near, and the squared distance to it."""
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        corners = np.ascontiguousarray(points // self.side)
        keys, cell = np.unique(corners.view(f"V{corners.dtype.itemsize * corners.shape[1]}").ravel(), return_inverse=True)
        names = [key.tobytes() for key in keys]
        if len(self.candidates) > _REMEMBERED:
            self.candidates.clear()
        new = [i for i, name in enumerate(names) if name not in self.candidates]
        for start in range(0, len(new), _AT_ONCE):
            block = new[start : start + _AT_ONCE]
            near = self._not_dominated(keys[block].view(corners.dtype).reshape(len(block), -1) * self.side)
            self.candidates.update((names[i], np.flatnonzero(some)) for i, some in zip(block, near))

        found = [self.candidates[name] for name in names]
        entries, distances = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
        for start in range(0, len(points), _AT_ONCE):
            block = slice(start, start + _AT_ONCE)
            entries[block], distances[block] = self._compare(points[block], [found[i] for i in cell[block]])
        return entries, distances

    def _not_dominated(self, low: np.ndarray) -> np.ndarray:
        """For each cell, given by its lowest corner, the entries that may be nearest to a point in it."""
        smallest, largest = np.zeros((2, len(low), len(self.codebook)), np.int64)
        for corners, values in zip(low.T, self.codebook.T):
            levels, at = np.unique(corners, return_inverse=True)
            above, below = levels[:, None] - values, values - (levels + self.side - 1)[:, None]
            smallest += (np.maximum(np.maximum(above, below), 0) ** 2)[at]
            largest += (np.minimum(above, below) ** 2)[at]
        return smallest <= largest.min(axis=1, keepdims=True)

    def _compare(self, points: np.ndarray, candidates: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(some) for some in candidates])
        entry, point = np.concatenate(candidates), np.repeat(np.arange(len(points)), sizes)
        apart = points[point] - self.codebook[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        least = np.minimum.reduceat(distance, np.append(0, np.cumsum(sizes)[:-1]))
        hits = np.flatnonzero(distance == least[point])
        return entry[hits[np.unique(point[hits], return_index=True)[1]]], least
