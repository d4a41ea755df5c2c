"""Building MLlib vectors from array columns and turning results back into plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sparse_vector(df: DataFrame, size: int, idx: str, val: str, out: str = "features") -> DataFrame:
    """``df`` with a ``size``-slot vector ``out`` from ascending 0-based slots and their values.

    The gaps between slots are filled with zeros, and the assembler stores the
    result sparsely where that is shorter.  Rows where either array is NULL get
    a NULL vector, and rows with empty arrays one of zeros.
    """
    slots, values = (F.coalesce(F.col(c), F.array()) for c in (idx, val))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    gap = lambda slot, i: slot - F.coalesce(F.get(slots, i - 1), F.lit(-1)) - 1
    filled = F.flatten(F.transform(slots, lambda slot, i: F.concat(zeros(gap(slot, i)), F.array(F.get(values, i)))))
    rest = size - 1 - F.coalesce(F.get(slots, F.size(slots) - 1), F.lit(-1))
    every_slot = array_to_vector(F.concat(filled, zeros(rest)))
    # the declared length saves the assembler a job that would look at the first row
    sized = df.withColumn("_slots", every_slot.alias("_slots", metadata={"ml_attr": {"num_attrs": size}}))
    packed = VectorAssembler(inputCols=["_slots"], outputCol="_packed").transform(sized)
    known = F.col(idx).isNotNull() & F.col(val).isNotNull()
    return packed.withColumn(out, F.when(known, F.col("_packed"))).drop("_slots", "_packed")


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    """Numeric columns as one vector column; rows with a NULL input are skipped."""
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="skip").transform(df)


def dense_vector(arr: str | Column) -> Column:
    """An array of doubles as a dense vector (JVM-side)."""
    return array_to_vector(F.col(arr) if isinstance(arr, str) else arr)


def to_array(vec: str | Column) -> Column:
    return vector_to_array(F.col(vec) if isinstance(vec, str) else vec)


def element(vec: str | Column, i: int) -> Column:
    """Slot ``i`` of a vector column as a double."""
    return to_array(vec)[i]


def hash_split(df: DataFrame, key: str, fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into (first, rest) by a seeded hash of ``key``.

    Unlike ``randomSplit`` the assignment depends only on the key and seed, not
    on partitioning, so reruns and recomputations after executor loss agree.
    """
    u = (F.abs(F.xxhash64(F.col(key), F.lit(seed))) % 1_000_000) / 1_000_000.0
    tagged = df.withColumn("_u", u)
    return tagged.where(F.col("_u") < fraction).drop("_u"), tagged.where(F.col("_u") >= fraction).drop("_u")


def split_label(df: DataFrame, key: str, fraction: float, seed: int, first: str = "train", rest: str = "test") -> DataFrame:
    """Tag each row with the part :func:`hash_split` puts it in."""
    u = (F.abs(F.xxhash64(F.col(key), F.lit(seed))) % 1_000_000) / 1_000_000.0
    return df.withColumn("part", F.when(u < fraction, F.lit(first)).otherwise(F.lit(rest)))


def name_slots(df: DataFrame, features: str, names: Sequence[str]) -> DataFrame:
    """``df`` whose vector column ``features`` carries a name for each slot, so that slots can be picked by name."""
    attrs = {"attrs": {"numeric": [{"idx": i, "name": n} for i, n in enumerate(names)]}, "num_attrs": len(names)}
    return df.withColumn(features, F.col(features).alias(features, metadata={"ml_attr": attrs}))


def content_split(df: DataFrame, shares: dict[str, float], seed: int, name: str = "part") -> DataFrame:
    """Tag each row with one of the parts in ``shares``, by a seeded hash of all its columns.

    The part depends on nothing but the row and the seed: not on files, their
    order or retried tasks.  Rows with equal content fall into the same part, so
    no training row comes back in a test.  Vector columns are compared by value.
    """
    content = [to_array(f.name) if isinstance(f.dataType, VectorUDT) else F.col(f.name) for f in df.schema]
    at = F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(1_000_000)) / 1_000_000
    *first, last = shares
    part, upto = None, 0.0
    for key in first:
        upto += shares[key] / sum(shares.values())
        part = F.when(at < upto, key) if part is None else part.when(at < upto, key)
    return df.withColumn(name, F.lit(last) if part is None else part.otherwise(last))
