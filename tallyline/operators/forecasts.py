"""Forecasts of monthly purchases per product group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import Stages
from tallyline.tables import MONTH_COLUMNS

DECAYS = (0.3, 0.6, 0.8, 0.9, 0.97)  # weight of a year's purchases relative to the year after it
SEASONS = (0.0, 0.5, 1.0)            # share of the month's own history, the rest being the group's average month


def monthly_group_totals(sales: DataFrame, last_year: int, groups: int = 9) -> DataFrame:
    """Purchases per product_group_id, year and month; exact copies count once, amounts outside 1..100000 don't."""
    rows = sales.where(F.col("product_group_id").between(1, groups) & F.col("year").between(1900, last_year)).distinct()
    valid = [F.sum(F.when(F.col(c).between(1, 100000), F.col(c).cast("bigint"))).alias(c) for c in MONTH_COLUMNS]
    wide = rows.groupBy("product_group_id", "year").agg(*valid)
    return wide.select("product_group_id", "year", F.posexplode(F.array(*MONTH_COLUMNS)).alias("at", "amount")) \
        .select("product_group_id", "year", (F.col("at") + 1).alias("month"), F.coalesce("amount", F.lit(0)).alias("amount"))


def group_forecast(sales: DataFrame, year: int = 2021, groups: int = 9, trials: int = 10) -> DataFrame:
    """Forecast and actual purchases per group and month of ``year``; always one row for each.

    A forecast is an exponentially weighted mean of earlier years, drawn towards
    the group's average month. How fast years fade, and how far months keep
    their own level, is what would have forecast the ``trials`` years before
    ``year`` best. Purchases of ``year`` itself are only compared with. Groups
    without any history are forecast at 0.
    """
    spark = sales.sparkSession
    totals = Stages(spark, "group-months").write(monthly_group_totals(sales, year, groups))
    first = totals.where(F.col("year") < year).agg(F.min("year")).first()[0] or year
    upto = lambda a, b: F.explode(F.sequence(F.lit(a), F.lit(b)))
    decays = F.explode(F.array(*map(F.lit, DECAYS))).alias("decay")
    # the targets are few, whatever the number of rows: groups x months x years tried x decays
    targets = spark.range(1).select(upto(1, groups).alias("product_group_id")).select("*", upto(1, 12).alias("month")) \
        .select("*", upto(year - trials, year).alias("target")).select("*", decays)
    age = F.col("target") - 1 - F.col("year")
    known = totals.select("*", upto(year - trials, year).alias("target")).where("year < target").select("*", decays) \
        .groupBy("product_group_id", "month", "target", "decay").agg(F.sum(F.col("amount") * F.pow("decay", age)).alias("weighted"))
    weights = (1 - F.pow("decay", F.col("target") - first)) / (1 - F.col("decay"))
    own = F.when(F.col("target") > first, F.coalesce("weighted", F.lit(0.0)) / weights).otherwise(0.0)
    cells = targets.join(known, ["product_group_id", "month", "target", "decay"], "left").withColumn("own", own)
    level = cells.groupBy("product_group_id", "target", "decay").agg(F.avg("own").alias("level"))
    actual = totals.select("product_group_id", "month", F.col("year").alias("target"), F.col("amount").alias("actual"))
    tried = Stages(spark, "group-forecasts").write(
        cells.join(level, ["product_group_id", "target", "decay"]).join(actual, ["product_group_id", "month", "target"], "left")
        .select("*", F.explode(F.array(*map(F.lit, SEASONS))).alias("season"))
        .select("product_group_id", "month", "target", "decay", "season", F.coalesce("actual", F.lit(0)).alias("actual"),
                (F.col("season") * F.col("own") + (1 - F.col("season")) * F.col("level")).alias("forecast")))
    best = tried.where(F.col("target") < year).groupBy("decay", "season").agg(
        F.round(F.sum(F.abs(F.col("forecast") - F.col("actual"))), 3).alias("missed")).orderBy("missed", "decay", "season").first()
    return tried.where((F.col("target") == year) & (F.col("decay") == best.decay) & (F.col("season") == best.season)) \
        .select("product_group_id", "month", "actual", "forecast")
