"""Jobs on buyers and on arriving sales rows: cohorts, value segments, revenue cube, ranking scores and revision history."""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.ml import valid_ratings
from tallyline.operators.ordering import number_rows
from tallyline.session import Stages
from tallyline.tables import MONTH_COLUMNS

DAY = 86_400_000_000  # microseconds


# --------------------------------------------------------------------------- sales rows as they arrive

def revision_history(arrivals: DataFrame) -> DataFrame:
    """Every version of a product-year with the time it became valid and was replaced; repeats add nothing."""
    key, content = ["product_id", "year"], ["product_group_id", *MONTH_COLUMNS]
    order = Window.partitionBy(*key).orderBy("arrival_id")
    values = F.struct(*content)
    versions = arrivals.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where("not _same")
    valid_to = F.lead("loaded_at").over(order)
    return versions.select(*key, F.row_number().over(order).alias("version"), *content, F.col("loaded_at").alias("valid_from"),
                           valid_to.alias("valid_to"), F.lead("arrival_id").over(order).isNull().alias("is_current"))


def feed_report(arrivals: DataFrame) -> DataFrame:
    """Arrivals per channel and store: how many brought a new product-year, and how many came after it."""
    fields = F.from_csv("origin", F.lit("channel string, store string, clerk string"), {"quote": '"', "escape": '"'})
    filled = lambda c: F.when(c != "", c)
    rows = arrivals.withColumn("_f", fields).select(
        "arrival_id", "product_id", "year", filled(F.lower(F.trim("_f.channel"))).alias("channel"),
        filled(F.col("_f.store")).alias("store"), filled(F.col("_f.clerk")).alias("clerk"))
    first = rows.groupBy("product_id", "year").agg(F.min(F.struct("arrival_id", "channel", "store")).alias("f")).select("f.*")
    none = F.lit(0).cast("bigint")
    counts = rows.groupBy("channel", "store").agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("clerk").alias("clerks")) \
        .withColumn("new_keys", none).unionByName(
            first.groupBy("channel", "store").agg(F.count(F.lit(1)).alias("new_keys")).withColumns({"arrivals": none, "clerks": none}))
    return counts.groupBy("channel", "store").agg(*[F.sum(c).alias(c) for c in ("arrivals", "new_keys", "clerks")]).select(
        "channel", "store", "arrivals", "new_keys", (F.col("arrivals") - F.col("new_keys")).alias("later_copies"), "clerks")


# --------------------------------------------------------------------------- buyers

# Members of each first-purchase month and how many of them buy in each later month.
RETENTION_SQL = """
WITH p AS (SELECT DISTINCT member_id, date_trunc('month', bought_at) AS m FROM baskets WHERE member_id IS NOT NULL),
f AS (SELECT member_id, min(m) AS cohort FROM p GROUP BY member_id),
s AS (SELECT cohort, count(*) AS members FROM f GROUP BY cohort),
a AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(*) AS active FROM p JOIN f USING (member_id) GROUP BY ALL),
g AS (SELECT cohort, members, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM p)) + 1)) AS k FROM s)
SELECT CAST(cohort AS DATE) AS cohort, CAST(k AS INT) AS months_since, members, coalesce(active, 0) AS active,
       coalesce(active, 0) / members AS retention
FROM g LEFT JOIN a USING (cohort, k)
"""


def retention_cohorts(baskets: DataFrame) -> DataFrame:
    """Per month of first purchase: the members who buy again in each month up to the latest purchase."""
    number = F.year("bought_at") * 12 + F.month("bought_at") - 1
    bought = baskets.where(F.col("member_id").isNotNull()).select("member_id", number.alias("month")).distinct()
    first = bought.groupBy("member_id").agg(F.min("month").alias("cohort"))
    active = Stages(baskets.sparkSession, "cohorts").write(
        bought.join(first, "member_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("active")))
    last = active.agg(F.max(F.col("cohort") + F.col("months_since"))).first()[0]
    grid = active.where("months_since = 0").select("cohort", F.col("active").alias("members"),
                                                   F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("months_since"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "months_since"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort"), "months_since", "members",
        count.alias("active"), (count / F.col("members")).alias("retention"))


# Buyers in fifths by recency, frequency and volume.
VALUE_SEGMENTS_SQL = """
WITH b AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY bought_at) AS k FROM baskets WHERE member_id IS NOT NULL),
m AS (SELECT member_id, max(bought_at) AS last_bought_at, min(CASE WHEN k = 3 THEN bought_at END) AS regular_since, count(*) AS baskets,
             CAST(sum(coalesce(len(items), 0)) AS BIGINT) AS items FROM b GROUP BY member_id)
SELECT *, CAST(ntile(5) OVER (ORDER BY last_bought_at, member_id) AS INT) AS recency,
       CAST(ntile(5) OVER (ORDER BY baskets, member_id) AS INT) AS frequency, CAST(ntile(5) OVER (ORDER BY items, member_id) AS INT) AS volume,
       percent_rank() OVER (ORDER BY items) AS volume_percent_rank, cume_dist() OVER (ORDER BY items) AS volume_cumulative
FROM m
"""


def value_segments(baskets: DataFrame) -> DataFrame:
    """Fifths of all buyers by last purchase, number of baskets and number of items.

    Positions come from distributed sorts, so no task ranks all buyers.
    """
    bought = baskets.where(F.col("member_id").isNotNull())
    third = bought.select("member_id", "bought_at", F.row_number().over(Window.partitionBy("member_id").orderBy("bought_at")).alias("k")) \
        .where("k <= 3").where("k = 3").select("member_id", F.col("bought_at").alias("regular_since"))
    members = bought.groupBy("member_id").agg(
        F.max("bought_at").alias("last_bought_at"), F.count(F.lit(1)).alias("baskets"),
        F.sum(F.coalesce(F.array_size("items"), F.lit(0))).alias("items")).join(third, "member_id", "left")
    for column, place in (("last_bought_at", "recency"), ("baskets", "frequency"), ("items", "volume")):
        members = number_rows(members, [column, "member_id"], name=place, start=0)
    members = Stages(baskets.sparkSession, "value-segments").write(members)
    n = members.count()
    size, larger = divmod(n, 5)  # the first groups have one member more

    def fifth(place: str):
        at, edge = F.col(place), larger * (size + 1)
        return (F.when(at < edge, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - edge) / max(size, 1))) + 1).cast("int").alias(place)

    ties = members.groupBy("items").agg(F.min("volume").alias("_fewer"), F.max("volume").alias("_last"))
    return members.join(ties, "items").select(
        "member_id", "last_bought_at", "regular_since", "baskets", "items", fifth("recency"), fifth("frequency"), fifth("volume"),
        (F.col("_fewer") / max(n - 1, 1)).alias("volume_percent_rank"), ((F.col("_last") + 1) / n).alias("volume_cumulative"))


def first_purchase_survival(members: DataFrame, baskets: DataFrame) -> DataFrame:
    """Median days to the first purchase by age, from a Weibull model that counts members who haven't bought yet."""
    end = baskets.agg(F.max("bought_at")).first()[0]
    new = members.where(F.col("age").between(13, 110) & (F.col("joined_at") < F.lit(end))).select("member_id", "age", "joined_at")
    first = new.join(baskets.select("member_id", "bought_at"), "member_id").where("bought_at > joined_at") \
        .groupBy("member_id").agg(F.min("bought_at").alias("bought_at"))
    days = (F.unix_micros(F.coalesce("bought_at", F.lit(end))) - F.unix_micros("joined_at")) / DAY
    spans = new.join(first, "member_id", "left").select(
        "age", days.alias("label"), F.col("bought_at").isNotNull().cast("double").alias("censor"))
    spans = Stages(members.sparkSession, "survival").write(VectorAssembler(inputCols=["age"], outputCol="features").transform(spans))
    ages = spans.groupBy("age").agg(F.count(F.lit(1)).alias("members"), F.sum("censor").cast("bigint").alias("buyers"))
    if spans.isEmpty():
        return ages.withColumn("median_days", F.lit(None).cast("double"))
    model = AFTSurvivalRegression(maxIter=1000, tol=1e-9).fit(spans)
    median = F.exp(F.lit(model.intercept) + F.lit(float(model.coefficients[0])) * F.col("age")) * F.pow(F.log(F.lit(2.0)), F.lit(model.scale))
    return ages.withColumn("median_days", median)


# --------------------------------------------------------------------------- orders

# Orders and revenue for every combination of subtotals over region, year and market segment.
REVENUE_CUBE_SQL = """
SELECT CAST(grouping(r_name, y, c_mktsegment) AS INT) AS level, r_name AS region, y AS order_year, c_mktsegment AS segment,
       count(*) AS orders, sum(o_totalprice) AS revenue
FROM (SELECT r_name, CAST(year(o_orderdate) AS INT) AS y, c_mktsegment, o_totalprice FROM orders
      LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey)
GROUP BY CUBE (r_name, y, c_mktsegment)
"""


def revenue_cube(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Orders and revenue by region, year and segment with all subtotals; summed once before the cube multiplies rows."""
    places = nation.join(region, nation.n_regionkey == region.r_regionkey, "left").select("n_nationkey", F.col("r_name").alias("region"))
    buyers = customer.join(places, customer.c_nationkey == places.n_nationkey, "left").select(
        F.col("c_custkey").alias("o_custkey"), "region", F.col("c_mktsegment").alias("segment"))
    fine = orders.join(buyers, "o_custkey", "left").groupBy("region", F.year("o_orderdate").alias("order_year"), "segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").alias("total"))
    return fine.cube("region", "order_year", "segment").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("orders"), F.sum("total").alias("revenue")) \
        .select("level", "region", "order_year", "segment", "orders", "revenue")


def soft_segments(orders: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Degrees of membership of every customer in ``k`` Gaussian segments of recency and spending."""
    price = F.col("o_totalprice")
    usable = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & (price > 0) & (price < float("inf")))
    last = usable.agg(F.max("o_orderdate")).first()[0]
    days = (F.unix_micros(F.lit(last).cast("timestamp")) - F.unix_micros(F.max(F.col("o_orderdate").cast("timestamp")))) / DAY
    customers = Stages(orders.sparkSession, "segments").write(VectorAssembler(inputCols=["recency_days", "log_spend"], outputCol="features").transform(
        usable.groupBy("o_custkey").agg(days.alias("recency_days"), F.log(F.sum(price)).alias("log_spend"))))
    model = GaussianMixture(k=k, seed=seed, maxIter=300, tol=1e-3, probabilityCol="probability").fit(customers)
    degrees = model.transform(customers).withColumn("membership", vector_to_array("probability"))
    return degrees.select("o_custkey", "recency_days", "log_spend", "membership",
                          (F.array_position("membership", F.array_max("membership")) - 1).cast("int").alias("segment"))


# --------------------------------------------------------------------------- movies

def popularity_ranking_score(ratings: DataFrame, cutoff: str = "2025-01-01", k: int = 10, liked: float = 4.0) -> DataFrame:
    """How well the most-rated movies that a member hasn't rated yet match what the member likes after ``cutoff``.

    A movie's place in a member's list is its popularity rank less the number
    of more popular movies that the member had rated, so no list is built.
    """
    rows = valid_ratings(ratings).withColumn("old", F.col("rated_at") < F.lit(cutoff).cast("timestamp")).where(F.col("old") | (F.col("rating") >= liked))
    popular = rows.where("old").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranks = number_rows(popular, [F.col("n").desc(), "movie_id"], name="rank").select("movie_id", "rank")
    seen = F.count_if("old").over(Window.partitionBy("user_id").orderBy("rank"))
    placed = rows.join(ranks, "movie_id", "left").withColumn("place", F.col("rank") - seen).where("not old")
    scored = placed.groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"),
                                           F.array_sort(F.collect_list(F.when(F.col("place") <= k, F.col("place")))).alias("places"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    gain = lambda p: 1 / F.log2(p + 1)
    most = F.least(F.lit(k), F.col("relevant"))
    return scored.select(
        "user_id", "relevant", F.size("places").alias("hits"), (F.size("places") / k).alias(f"precision_at_{k}"),
        (F.size("places") / F.col("relevant")).alias(f"recall_at_{k}"),
        (total(F.transform("places", lambda p, i: (i + 1) / p)) / most).alias("average_precision"),
        (total(F.transform("places", gain)) / total(F.transform(F.sequence(F.lit(1), most), gain))).alias(f"ndcg_at_{k}"))


def frequency_drivers(members: DataFrame, baskets: DataFrame, follows: DataFrame) -> DataFrame:
    """How age, newsletter and followers change the rate at which members buy: term, coefficient, std_error, rate_ratio.

    A Poisson regression of the number of purchases since joining, with the years of membership as
    exposure. Members count who joined before the last basket, are 13 to 110 years old and have a
    readable profile that says whether they get the newsletter.
    """
    end = F.broadcast(baskets.agg(F.max("bought_at").alias("end")))
    newsletter = F.to_json(F.expr("try_variant_get(try_parse_json(profile), '$.newsletter', 'variant')"))
    known = members.crossJoin(end).where("joined_at < end and age between 13 and 110").withColumn("newsletter", newsletter) \
        .where(F.col("newsletter").isin("true", "false"))
    bought = baskets.select("member_id", "bought_at").join(known.select("member_id", "joined_at"), "member_id") \
        .where("bought_at > joined_at").groupBy("member_id").agg(F.count(F.lit(1)).alias("purchases"))
    followers = follows.where("src != dst").select("src", "dst").distinct().groupBy(F.col("dst").alias("member_id")).agg(
        F.count(F.lit(1)).alias("followers"))
    none = F.lit(0)
    rows = known.join(bought, "member_id", "left").join(followers, "member_id", "left").select(
        F.coalesce("purchases", none).cast("double").alias("purchases"),
        F.log((F.unix_micros("end") - F.unix_micros("joined_at")) / (365.25 * DAY)).alias("exposure"),
        F.col("age").cast("double"), (F.col("newsletter") == "true").cast("double").alias("newsletter"),
        F.log1p(F.coalesce("followers", none)).alias("followers"))
    terms = ["age", "newsletter", "followers"]
    rows = Stages(members.sparkSession, "purchase-frequency").write(VectorAssembler(inputCols=terms, outputCol="features").transform(rows))
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="purchases", offsetCol="exposure", tol=1e-12, maxIter=100).fit(rows)
    values = [model.intercept, *model.coefficients]
    *errors, of_intercept = model.summary.coefficientStandardErrors
    return members.sparkSession.createDataFrame(
        [(t, float(v), float(e)) for t, v, e in zip(["intercept", *terms], values, [of_intercept, *errors])],
        "term string, coefficient double, std_error double").withColumn("rate_ratio", F.exp("coefficient"))
