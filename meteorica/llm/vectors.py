"""Vectors as rows of whole numbers in Arrow batches, shared by the operators that compute on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this size of a whole-number component, squared distances may exceed 64 bits.
MAX_COMPONENT = 2**27
# Rows that a task adds up by itself before it hands the sums on.
ROWS_A_SUM = 1 << 16


def is_finite(vector: Column) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def scaled(vector: Column, factor: int, greatest: int = MAX_COMPONENT) -> Column:
    """floor(factor * component) of every component; too great ones are an error, not a wrong result."""
    step = lambda x: F.floor(x.cast("double") * factor)
    fits = lambda x: F.abs(x.cast("double") * factor) < greatest
    error = F.raise_error(F.lit(f"a vector component is too great for steps of 1/{factor}")).cast("long")
    return F.transform(vector, lambda x: F.when(fits(x), step(x)).otherwise(error))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists as a matrix with one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums_batch(held: dict[int, np.ndarray]) -> pa.RecordBatch:
    value = pa.float64() if any(v.dtype.kind == "f" for v in held.values()) else pa.int64()
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array([v.ravel() for v in held.values()], pa.list_(value))], ["part", "sums"])


def summed(vectors: DataFrame, sums: Callable[[np.ndarray], dict[int, np.ndarray]], width: int, vector: str = "x", type_name: str = "bigint") -> dict[int, list]:
    """Sums over all rows of ``vectors``, by group and place.

    ``sums`` gives one array per group for a batch of rows; Spark adds them up, whole numbers
    exactly.  Only as many numbers as there are groups and places reach the Spark driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        rows = 0
        for batch in batches:
            for part, value in sums(matrix(batch.column(0), width)).items():
                held[part] = held[part] + value if part in held else value
            rows += len(batch)
            if held and rows >= ROWS_A_SUM:
                yield _sums_batch(held)
                held, rows = {}, 0
        if held:
            yield _sums_batch(held)

    rows = vectors.select(vector).mapInArrow(partial, f"part int, sums array<{type_name}>").select("part", F.posexplode("sums").alias("place", "value"))
    total = F.sum(F.col("value").cast("decimal(38,0)") if type_name == "bigint" else "value")
    out: dict[int, list] = {}
    for r in rows.groupBy("part", "place").agg(total.alias("total")).orderBy("part", "place").collect():
        out.setdefault(r["part"], []).append(int(r["total"]) if type_name == "bigint" else r["total"])
    return out
