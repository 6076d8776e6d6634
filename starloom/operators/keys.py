"""Dense surrogate keys at scale.

Rows are numbered 1..n (or from any start) in a total order without moving all rows into one
task: Spark deals them into ranges of that order and sorts each range, so a row's number is the
count of rows in earlier ranges plus its place in its own. The dealt rows are checkpointed to
``spark.checkpoint.dir`` with their places, which freezes the ranges: counts and numbers read the
same rows, also after a lost executor.

Rows equal in every order column are interchangeable; a tag taken from the input order spreads
them, so even one row repeated a billion times does not land in one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TIE, _RANGE, _PLACE, _BEFORE = "_key_tie", "_key_range", "_key_place", "_key_before"
#: Spark's increasing ids hold the partition above this bit and count its rows below.
_ROW_BITS = (1 << 33) - 1


def place_in_order(df: DataFrame, columns, partitions: int | None = None) -> DataFrame:
    """``df`` dealt into ranges of ``columns`` (NULLs first), with each row's range and its place there from 0."""
    order = [F.col(c).asc_nulls_first() for c in (*columns, _TIE)]
    dealt = df.withColumn(_TIE, F.monotonically_increasing_id())
    dealt = dealt.repartitionByRange(partitions, *order) if partitions else dealt.repartitionByRange(*order)
    placed = dealt.sortWithinPartitions(*order).withColumns({
        _RANGE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)),
    })
    return placed.drop(_TIE).checkpoint()


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by,
    *,
    partition_by=(),
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` (first column): dense numbers in ascending ``order_by`` (NULLs first,
    text by code point), starting at ``start`` within each ``partition_by`` group.

    ``start`` may be a column of the input, for example a group's previous maximum + 1.
    ``partitions`` is the number of ranges; by default Spark's shuffle settings decide.
    """
    groups = list(partition_by)
    placed = place_in_order(df, [*groups, *order_by], partitions)
    sizes = placed.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_key_size"))
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    offsets = sizes.select(_RANGE, F.coalesce(F.sum("_key_size").over(before), F.lit(0)).alias(_BEFORE))
    numbered = placed.join(F.broadcast(offsets), _RANGE).withColumn(_PLACE, F.col(_PLACE) + F.col(_BEFORE))
    if groups:
        firsts = numbered.groupBy(*[F.col(g).alias(f"_key_group_{i}") for i, g in enumerate(groups)]).agg(F.min(_PLACE).alias("_key_first"))
        same = [F.col(g).eqNullSafe(F.col(f"_key_group_{i}")) for i, g in enumerate(groups)]
        numbered = numbered.join(firsts, same).withColumn(_PLACE, F.col(_PLACE) - F.col("_key_first"))
    first = start if isinstance(start, Column) else F.lit(start)
    return numbered.select((F.col(_PLACE) + first).cast("bigint").alias(key), *df.columns)
