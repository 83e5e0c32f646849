"""Sets of row ids as bits.

Row ids of a store lie close together.  A set of them takes one number for each
block of 64 neighbours, which tasks combine with a bitwise or before they
shuffle anything.  Ids that lie far apart take a number each, so no set grows
beyond a plain list by more than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_block(column: str) -> Column:
    """The block of 64 neighbours that an id lies in."""
    return F.shiftright(F.col(column), 6)


def id_bit(column: str) -> Column:
    """The id's bit within its block."""
    return F.expr(f"shiftleft(1L, cast({column} & 63 as int))")


def ids_of(block: str, bits: str) -> Column:
    """The ids, as an array, that the bits of a block stand for."""
    set_bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda n: F.getbit(F.col(bits), n) == 1)
    return F.transform(set_bits, lambda n: F.shiftleft(F.col(block), 6) + n)


def count_ids(rows: DataFrame, column: str) -> DataFrame:
    """(store_id, rows, ids): rows of each store and different ids in them."""
    blocks = rows.groupBy("store_id", id_block(column).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(id_bit(column)).alias("bits")
    )
    return blocks.groupBy("store_id").agg(F.sum("rows").alias("rows"), F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("ids"))
