"""Column expressions over the words of a text, and tables of hashed word features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def buckets(hashes: Column, n: int, pairs: bool = False) -> Column:
    """Bucket numbers below n of the hashed words, and of neighbouring pairs of words too if wanted."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(n)).cast("int"))
    if not pairs:
        return single
    double = F.zip_with(
        hashes, F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(n)).cast("int")
    )
    return F.concat(single, double)


def bucket_arrays(values: DataFrame, n: int, missing: float = 0.0) -> list[Column]:
    """A table (bucket, value, ...) of at most n buckets as one constant array for each value column.

    `missing` is the value of buckets that the table lacks. The n rows come to the driver and
    go into the plan as text that Spark casts once, so lookups stay inside built-in functions.
    """
    rows = {row[0]: row[1:] for row in values.collect()}
    lacking = (missing,) * (len(values.columns) - 1)
    columns = zip(*(rows.get(i, lacking) for i in range(n)))
    return [F.split(F.lit(",".join(f"{x:.4f}" for x in column)), ",").cast("array<double>") for column in columns]


def labelled_sample(labels: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most `rows` labelled rows, chosen by a hash of the id so that the choice is stable."""
    return labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(rows)
