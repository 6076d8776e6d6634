"""How likely each customer buys again within the next months."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months within which a customer is to return.
AHEAD = 3
#: Earlier cutoffs, one every ``AHEAD`` months, from which the model learns.
LESSONS = 4
HABITS = ("days", "days_of_year", "days_of_quarter", "months_since", "months_known")


def purchase_days(sales: DataFrame) -> DataFrame:
    """``(customer_id, day)``: each day on which a customer bought; rows without customer or time are left out."""
    known = sales.where(F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull())
    return known.select("customer_id", F.to_date("transaction_time").alias("day")).distinct()


def habits(days: DataFrame, cutoff: dt.date, months_before: int = 0) -> DataFrame:
    """One row per customer who bought before ``months_before`` months ahead of ``cutoff``: habits until
    then, on a logarithmic scale, and whether the customer ``returned`` in the ``AHEAD`` months after."""
    start = F.add_months(F.lit(cutoff), -months_before)
    past = F.col("day") < start

    def since(months: int):
        return F.count(F.when(past & (F.col("day") >= F.add_months(start, -months)), 1))

    rows = days.where(F.col("day") < F.add_months(start, AHEAD)).groupBy("customer_id").agg(
        F.count(F.when(past, 1)).alias("days"), since(12).alias("days_of_year"), since(3).alias("days_of_quarter"),
        F.months_between(start, F.max(F.when(past, F.col("day")))).alias("months_since"),
        F.months_between(start, F.min(F.when(past, F.col("day")))).alias("months_known"),
        F.max("day").alias("last"),
    ).where("days > 0")
    return rows.select("customer_id", *[F.log1p(h).alias(h) for h in HABITS], (F.col("last") >= start).alias("returned"))


def return_probabilities(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(customer_id, return_probability, returned)`` for everyone who bought before ``cutoff``.

    A logistic regression learns from earlier cutoffs how habits foretell a return. The last of these
    lies ``AHEAD`` months back, so no sale from ``cutoff`` on has a part in a probability.
    Without any earlier cutoff to learn from, every probability is one half.
    """
    before = days.where(F.col("day") < F.lit(cutoff))
    lessons = reduce(DataFrame.unionByName, [habits(before, cutoff, AHEAD * (i + 1)) for i in range(LESSONS)])
    customers = habits(days, cutoff)
    if lessons.isEmpty():
        return customers.select("customer_id", F.lit(0.5).alias("return_probability"), "returned")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(HABITS), outputCol="habits"),
        LogisticRegression(featuresCol="habits", labelCol="label", regParam=1e-4),
    ]).fit(lessons.withColumn("label", F.col("returned").cast("double")))
    # Rounded, as the order in which rows are added up shows in the last digits.
    likely = F.round(vector_to_array("probability")[1], 6)
    return model.transform(customers).select("customer_id", likely.alias("return_probability"), "returned")


def returning_customers(days: DataFrame, proof: dt.date, ahead: dt.date) -> DataFrame:
    """``(cutoff, customer_id, returned, return_probability)`` for ``proof``, whose following months are
    known but were not used, and for ``ahead``, where ``returned`` is NULL."""

    def rows(cutoff: dt.date, returned) -> DataFrame:
        return return_probabilities(days, cutoff).select(F.lit(cutoff).alias("cutoff"), "customer_id", returned, "return_probability")

    return rows(proof, F.col("returned")).unionByName(rows(ahead, F.lit(None).cast("boolean").alias("returned")))
