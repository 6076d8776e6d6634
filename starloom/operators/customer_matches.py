"""Customer records that probably describe the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(text: Column) -> Column:
    """Lower case, without blanks at either end, several blanks in a row as one; NULL if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(text), " +", " "))
    return F.when(text != "", text)


def similar_names(people: DataFrame) -> DataFrame:
    """Pairs ``(address, name_a, name_b)`` of distinct names at one address that differ by one
    character inserted, deleted or replaced, with ``name_a < name_b``; ``people`` has distinct rows.

    Two names that differ by a replaced character are equal once each has lost the character at that
    place, and one that lacks a character of the other equals it without that character. So
    every name is written once for each of its characters, and equal rows are pairs: no name is
    compared with all others at its address, however many live there.
    """
    shared = people.groupBy("address").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("address")
    people = people.join(shared, "address")
    places = F.sequence(F.lit(1), F.length("name"))
    without = F.transform(places, lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))))
    cut = people.select("address", "name", F.posexplode(without).alias("place", "rest"))

    other = cut.withColumnRenamed("name", "other")
    replaced = cut.join(other, ["address", "place", "rest"]).where("name < other").select("address", "name", "other")
    shorter = people.select("address", F.col("name").alias("rest"))
    deleted = cut.join(shorter, ["address", "rest"]).select("address", "name", F.col("rest").alias("other"))
    return replaced.union(deleted).select(
        "address", F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b")).distinct()


def matching_customers(customers: DataFrame) -> DataFrame:
    """``(customer_a, customer_b, edits)``: pairs of ids, the smaller first, with rows of equal address
    and full names (first and last) that are equal (``edits`` 0) or one edit apart (1).

    Case and repeated blanks do not matter. Rows that lack a first name, last name or address match
    nothing. Names are compared once for all customers who share them, and only then are the
    customers of both names paired.
    """
    first, last, address = (_plain(F.col(c)) for c in ("customer_first_name", "customer_last_name", "customer_address"))
    known = customers.where(F.col("id").isNotNull()).select("id", address.alias("address"), F.concat(first, F.lit(" "), last).alias("name"))
    known = known.where("address is not null and name is not null").distinct()

    near = similar_names(known.select("address", "name").distinct())
    a = known.select("address", F.col("name").alias("name_a"), F.col("id").alias("a"))
    b = known.select("address", F.col("name").alias("name_b"), F.col("id").alias("b"))
    one_edit = near.join(a, ["address", "name_a"]).join(b, ["address", "name_b"]).where("a != b").select("a", "b", F.lit(1).alias("edits"))
    equal = a.join(b.withColumnRenamed("name_b", "name_a"), ["address", "name_a"]).where("a < b").select("a", "b", F.lit(0).alias("edits"))
    return equal.union(one_edit).groupBy(F.least("a", "b").alias("customer_a"), F.greatest("a", "b").alias("customer_b")).agg(
        F.min("edits").alias("edits"))
