"""k-means over vectors of whole numbers, so that every run on any cluster
gives the same centres: sums are exact, and means are rounded down.

Vectors are cut into one or more equal parts with a codebook each. Tasks
assign their vectors and send only one sum per entry and component; the new
codebooks, whose size doesn't depend on the number of vectors, go back to
them with the next pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST = 1 << 24  # of a whole component, so that squared distances fit into 64 bits

#: (vectors, entries) -> (number of the nearest entry, squared distance to it) of each vector
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def usable(vector: Column, scale: int) -> Column:
    """Whether no component is NULL, not finite or too large for exact distances."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST), F.lit(False))


def _parts(batch: pa.RecordBatch, parts: int) -> list[np.ndarray]:
    vectors = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)
    return [vectors[:, p] for p in range(parts)]


def starting_books(rows: DataFrame, order: list[Column], entries: int, parts: int) -> np.ndarray:
    """The first ``entries`` vectors in the given order, cut into parts: (parts, entries, components)."""
    first = [r[0] for r in rows.orderBy(*order, "whole").select("whole").limit(entries).collect()]
    return np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)


def _sums(books: np.ndarray, search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last one counts vectors
        for batch in batches:
            for vectors, book, total in zip(_parts(batch, len(books)), books, totals):
                nearest = search(vectors, book)[0]
                order = np.argsort(nearest, kind="stable")
                used, starts = np.unique(nearest[order], return_index=True)
                if len(used):
                    total[used, :-1] += np.add.reduceat(vectors[order], starts)
                    total[used, -1] += np.diff(starts, append=len(order))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], names=["slot", "total"])

    return add


def refine(rows: DataFrame, books: np.ndarray, search: Search, rounds: int) -> np.ndarray:
    """Assign all vectors and move each used entry to the mean of its vectors, rounded down, several times."""
    for _ in range(rounds):
        sums = rows.select("whole").mapInArrow(_sums(books, search), "slot bigint, total bigint").groupBy("slot").agg(
            F.sum(F.col("total").cast("decimal(38,0)")))
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), object)
        for slot, total in sums.collect():  # at most one per entry and component
            totals.flat[slot] = int(total)
        books, used = books.copy(), totals[..., -1] > 0
        books[used] = (totals[used][:, :-1] // totals[used][:, -1:]).astype(np.int64)
    return books


def assign(rows: DataFrame, books: np.ndarray, search: Search) -> DataFrame:
    """Replace ``whole`` by codes (the nearest entry of each part) and distance (squared, over all parts)."""
    names = [c for c in rows.columns if c != "whole"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search(vectors, book) for vectors, book in zip(_parts(batch, len(books)), books)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), len(books)).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), lists, pa.array(sum(distance for _, distance in found))],
                names=[*names, "codes", "distance"])

    schema = T.StructType([rows.schema[n] for n in names]).add("codes", T.ArrayType(T.IntegerType())).add(
        "distance", T.LongType())
    return rows.select(*names, "whole").mapInArrow(encode, schema)


def digest(numbers: np.ndarray) -> str:
    """SHA-256 of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
