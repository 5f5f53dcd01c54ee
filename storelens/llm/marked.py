"""A compact filter for values that a later join needs.

Before large rows are shuffled for a join, those that have no partner for sure
can stay where they are. The partners' hashes are marked in a bit map that every
task can hold. It grows with their number, as a full map would rule out nothing.
Other values may be marked by chance, so the join itself still decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import ship_package

#: Least bits of a map, as a power of two: 16 MB.
BITS = 27
_BUCKET = 15


def bits_for(values: int) -> int:
    """Bits of a map, as a power of two, of which ``values`` fill a quarter at
    most."""
    return max(BITS, (4 * values - 1).bit_length())


def place(value: Column, size: int) -> Column:
    """The bit of a hashed value in a map of 2 ** ``size`` bits."""
    return value.bitwiseAND(F.lit((1 << size) - 1))


def marked(values: DataFrame, value: Column) -> np.ndarray:
    """The packed bit map of all ``value``, hashed longs without nulls."""
    size = bits_for(values.count())
    bits = values.select((place(value, size) + 1).alias("bit")).select("bit", F.bitmap_bucket_number("bit").alias("bucket"))
    # Dealt out first, as a half-empty map per task would be larger than its bits.
    maps = bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(((1 << size - _BUCKET), (1 << _BUCKET) // 8), np.uint8)
    for row in maps.collect():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def is_marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each hashed value may be among those marked."""
    at = values.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def split(rows: DataFrame, values: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """Rows of which ``key``, a hashed long, is surely not among ``values`` (one
    column ``key``), and the others. Neither part is shuffled, so a join that
    decides on the second one moves few rows if few are concerned."""
    ship_package(rows.sparkSession)
    bits = rows.sparkSession.sparkContext.broadcast(marked(values, F.col("key")))

    @F.arrow_udf("boolean")
    def found(column: pa.Array) -> pa.Array:
        return pa.array(is_marked(bits.value, column.to_numpy(zero_copy_only=False)))

    return rows.where(~found(key)), rows.where(found(key))
