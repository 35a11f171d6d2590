"""Clickstream jobs over page views: traffic statistics, calendar parts, url handling,
deduplication, sampling, enrichment, funnels, sessions and distribution summaries.

Per-url and per-user results come from hash aggregation with map-side
combining, so the one url that holds a tenth of all views (or a hot member)
is pre-aggregated before any shuffle. Global summaries return a handful of
numbers to the driver and never the rows.
"""

from __future__ import annotations

from functools import reduce

import math

import pandas as pd
from pyspark.ml.feature import Binarizer, Bucketizer, QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.quantiles import global_lower_median, lower_median, median
from tallyline.functions.urls import canonical_page, page_of, query_string
from tallyline.operators.ordering import number_rows
from tallyline.operators.sales import dedup_keys
from tallyline.session import checkpoint_dir

VIEW_COLUMNS = ["view_id", "ts", "received_at", "user_id", "url", "status", "zip_code", "variant",
                "latency_ms", "referrer", "user_agent"]


def valid_latency(col: str = "latency_ms"):
    """Latency when present and not the -1 sentinel (any negative value), else null."""
    return F.when(F.col(col) >= 0, F.col(col))


def first_copy_per_view(df: DataFrame) -> DataFrame:
    """One row per view_id: the copy received first."""
    return dedup_keys(df, keys=["view_id"], order_by="received_at")


# --------------------------------------------------------------------------- aggregates

# Per-url and overall view counts, errors, latency range and time span.
TRAFFIC_STATS_SQL = """
SELECT url, count(*) AS views, count(*) FILTER (WHERE status >= 500) AS errors,
       avg(CASE WHEN latency_ms >= 0 THEN latency_ms END) AS mean_latency,
       min(CASE WHEN latency_ms >= 0 THEN latency_ms END) AS min_latency,
       max(CASE WHEN latency_ms >= 0 THEN latency_ms END) AS max_latency,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM page_views GROUP BY ROLLUP (url)
"""


def traffic_stats(df: DataFrame) -> DataFrame:
    lat = valid_latency()
    return df.rollup("url").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("status") >= 500).alias("errors"),
        F.avg(lat).alias("mean_latency"), F.min(lat).alias("min_latency"), F.max(lat).alias("max_latency"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


# Distinct visitors, distinct urls and the sum of distinct latencies per zip code.
ZIP_DISTINCT_SQL = """
SELECT zip_code, count(DISTINCT user_id) AS users, count(DISTINCT url) AS urls,
       sum(DISTINCT latency_ms) AS latency_distinct_sum
FROM page_views WHERE zip_code IS NOT NULL GROUP BY zip_code
"""


def zip_distinct(df: DataFrame) -> DataFrame:
    return df.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("url").alias("urls"),
        F.sum_distinct("latency_ms").alias("latency_distinct_sum"))


def approx_stats(df: DataFrame, min_views: int = 1000, rsd: float = 0.01, accuracy: int = 10_000,
                 frequent_share: float = 0.01) -> DataFrame:
    """Sketch-based distinct users and latency quantiles per busy url, and a frequent-url flag."""
    total = df.count()
    lat = valid_latency()
    g = df.groupBy("url").agg(
        F.count(F.lit(1)).alias("_views"),
        F.approx_count_distinct("user_id", rsd).alias("users_est"),
        F.percentile_approx(lat, [0.5, 0.95], accuracy).alias("_q"))
    return g.where(F.col("_views") >= min_views).select(
        "url", "users_est", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        (F.col("_views") >= F.lit(frequent_share * total)).alias("frequent"))


STATUS_CLASSES = ["s2xx", "s3xx", "s4xx", "s5xx", "other_status"]


def status_class(col: str = "status"):
    s = F.col(col)
    return (F.when(s.between(200, 299), "s2xx").when(s.between(300, 399), "s3xx")
            .when(s.between(400, 499), "s4xx").when(s.between(500, 599), "s5xx").otherwise("other_status"))


# Views per UTC day and status class, one column per class.
STATUS_PIVOT_SQL = """
SELECT CAST(ts AS DATE) AS view_date,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS s2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS s3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS s4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx,
       count(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 599) AS other_status
FROM page_views GROUP BY 1
"""


def status_pivot(df: DataFrame) -> DataFrame:
    """Cross-tabulate UTC day by status class; the class list is explicit so no extra pass is needed."""
    pivoted = (df.withColumn("_class", status_class()).groupBy(F.to_date("ts").alias("view_date"))
               .pivot("_class", STATUS_CLASSES).count())
    return pivoted.select("view_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in STATUS_CLASSES])


def latency_statistics(df: DataFrame) -> DataFrame:
    rows = df.where((F.col("latency_ms") >= 0) & F.col("variant").isNotNull())
    g = rows.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("_mean"), F.stddev_samp("latency_ms").alias("_sd"),
        F.skewness("latency_ms").alias("_skew"), F.kurtosis("latency_ms").alias("_kurt"),
        F.corr("latency_ms", F.col("status").cast("double")).alias("_r"))
    enough = F.col("n") >= 2
    return g.select("variant", "n", *[F.when(enough, F.col(src)).alias(dst) for src, dst in
                                      [("_mean", "mean"), ("_sd", "stddev"), ("_skew", "skewness"),
                                       ("_kurt", "kurtosis"), ("_r", "pearson")]])


# --------------------------------------------------------------------------- calendar

# Calendar parts and time differences per view, all in UTC.
CALENDAR_PARTS_SQL = """
SELECT view_id, CAST(ts AS DATE) AS view_date, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) AS INT) AS weekday,
       CAST(date_trunc('week', ts) AS DATE) AS week_start, CAST(date_trunc('month', ts) AS DATE) AS month_start,
       CAST(quarter(ts) AS INT) AS quarter,
       CAST(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000) AS BIGINT) AS delay_ms,
       CAST(CAST(ts AS DATE) - DATE '2026-03-01' AS INT) AS days_from_start
FROM page_views
"""


def calendar_parts(df: DataFrame, origin: str = "2026-03-01") -> DataFrame:
    d = F.to_date("ts")
    return df.select(
        "view_id", d.alias("view_date"), F.hour("ts").alias("hour"), (F.weekday(d) + 1).alias("weekday"),
        F.date_trunc("week", "ts").cast("date").alias("week_start"), F.trunc(d, "month").alias("month_start"),
        F.quarter(d).alias("quarter"),
        F.expr("(unix_micros(received_at) - unix_micros(ts)) div 1000").cast("bigint").alias("delay_ms"),
        F.datediff(d, F.lit(origin).cast("date")).alias("days_from_start"))


# --------------------------------------------------------------------------- urls

# Daily report per canonical page over the first-received copy of each view.
DAILY_REPORT_SQL = r"""
WITH firsts AS (
  SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY received_at) = 1
), pages AS (
  SELECT CAST(ts AS DATE) AS view_date, regexp_replace(lower(url), '(?s)\?.*$', '') AS p, view_id, user_id, status,
         CASE WHEN latency_ms >= 0 THEN latency_ms END AS lat
  FROM firsts
)
SELECT view_date, CASE WHEN ends_with(p, '/') THEN left(p, length(p) - 1) ELSE p END AS page,
       count(DISTINCT view_id) AS views, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate,
       quantile_disc(lat, 0.5) AS median_latency
FROM pages GROUP BY ALL
"""


def daily_report(df: DataFrame) -> DataFrame:
    """Per UTC day and canonical page: views, users, error rate and lower-median latency.

    The first-received copy of each view is found once (a sort-based reduction
    by view id) and its narrow projection checkpointed, so the counts and the
    median both read it instead of repeating the deduplication.
    """
    checkpoint_dir(df.sparkSession)
    rows = first_copy_per_view(df).select(
        F.to_date("ts").alias("view_date"), page_of("url").alias("page"), "view_id", "user_id", "status",
        valid_latency().alias("_lat")).checkpoint(eager=True)
    agg = rows.groupBy("view_date", "page").agg(
        F.count_distinct("view_id").alias("views"), F.count_distinct("user_id").alias("users"),
        (F.count_if(F.col("status") >= 500) / F.count(F.lit(1))).alias("error_rate"))
    med = lower_median(rows, ["view_date", "page"], "_lat", name="median_latency")
    return agg.join(med, ["view_date", "page"], "left")


# Exact median of valid latencies per url, mean of the middle pair for even counts.
MEDIAN_LATENCY_SQL = """
SELECT url, count(CASE WHEN latency_ms >= 0 THEN 1 END) AS n,
       median(CASE WHEN latency_ms >= 0 THEN latency_ms END) AS median
FROM page_views GROUP BY url
"""


def median_latency(df: DataFrame) -> DataFrame:
    urls = df.select("url").distinct()
    med = median(df.select("url", valid_latency().alias("_lat")), ["url"], "_lat", name="median", count_name="n")
    out = urls.join(med, "url", "left")
    return out.select("url", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "median")


def index_encoding(df: DataFrame) -> DataFrame:
    """Frequency index of each distinct url (ties by url) and its sparse one-hot vector; the last index is all zeros."""
    counts = df.groupBy("url").agg(F.count(F.lit(1)).alias("views"))
    numbered = number_rows(counts, [F.col("views").desc(), F.col("url").asc()], name="_idx", start=0)
    width, idx = numbered.count() - 1, F.col("_idx").cast("int")
    some = F.when(idx < width, 1).otherwise(0)
    onehot = F.struct(F.lit(width).cast("int").alias("size"), F.array_repeat(idx, some).alias("indices"),
                      F.array_repeat(F.lit(1.0), some).alias("values"))
    return numbered.select("url", "views", idx.alias("index"), onehot.alias("onehot"))


def query_params(df: DataFrame) -> DataFrame:
    """One row per non-empty '&'-separated piece of the query string, no decoding."""
    pieces = F.split(query_string("url"), "&", -1)
    rows = df.select("view_id", F.posexplode(pieces).alias("_pos", "_piece")).where(F.col("_piece") != "")
    eq = F.instr("_piece", "=")
    return rows.select(
        "view_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.when(eq > 0, F.expr("substring(_piece, 1, instr(_piece, '=') - 1)")).otherwise(F.col("_piece")).alias("name"),
        F.when(eq > 0, F.expr("substring(_piece, instr(_piece, '=') + 1)")).alias("value"))


def canonical_page_udf():
    """The canonicaliser as an Arrow-batched function, for callers and for SQL registration."""
    @F.pandas_udf(T.StringType())
    def canonical(urls: pd.Series) -> pd.Series:
        return urls.map(canonical_page, na_action="ignore")

    return canonical


def canonicalize(spark: SparkSession, df: DataFrame, function_name: str = "canonical_page") -> DataFrame:
    """Register the canonicaliser under a name and apply it from SQL."""
    spark.udf.register(function_name, canonical_page_udf())
    view = f"_views_{function_name}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT view_id, url, {function_name}(url) AS page FROM {view}")


# --------------------------------------------------------------------------- filters, samples, dedup

WATCHED_ZIPS = [10071, 10094, 10103, 10312, 10174]


# Failed views of logged-in visitors from the watched zip codes on product or checkout pages.
ERROR_VIEWS_SQL = f"""
SELECT * FROM page_views
WHERE (status >= 500 OR status = 404) AND user_id IS NOT NULL AND zip_code IN ({", ".join(map(str, WATCHED_ZIPS))})
  AND (starts_with(url, '/product/') OR starts_with(url, '/checkout')) AND latency_ms >= 0
"""


def error_views(df: DataFrame, zips=WATCHED_ZIPS) -> DataFrame:
    status = F.col("status")
    keep = (((status >= 500) | (status == 404)) & F.col("user_id").isNotNull() & F.col("zip_code").isin(list(zips))
            & (F.col("url").startswith("/product/") | F.col("url").startswith("/checkout"))
            & (F.col("latency_ms") >= 0))
    return df.where(keep)


STATUS_FRACTIONS = {200: 0.01, 304: 0.1, 404: 0.1, 500: 1.0, 503: 1.0}


def row_draw(df: DataFrame, seed: int):
    """A number from 0 to 1 that depends on a row's values and the seed alone."""
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def stratified_sample(df: DataFrame, fractions=STATUS_FRACTIONS, seed: int = 42) -> DataFrame:
    """Rows by their status' fraction; equal rows are drawn together, however the table is partitioned."""
    rate = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv]), F.col("status")), F.lit(0.0))
    return df.where(row_draw(df, seed) < rate)


def weighted_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Label every row 'train' or 'test' with one seeded draw per row, in a single pass."""
    cut = weights[0] / float(sum(weights))
    return df.withColumn("part", F.when(row_draw(df, seed) < cut, "train").otherwise("test"))


# --------------------------------------------------------------------------- enrichment and grouping

# Views of known members with the member's cleaned handle and age.
MEMBER_ENRICH_SQL = """
SELECT v.view_id, v.ts, v.user_id, v.url, v.status, lower(trim(m.handle)) AS handle, m.age
FROM page_views v JOIN members m ON v.user_id = m.member_id
"""


def member_enrich(views: DataFrame, members: DataFrame) -> DataFrame:
    dim = members.select(F.col("member_id").alias("user_id"), F.lower(F.trim("handle")).alias("handle"), "age")
    return views.join(dim, "user_id", "inner").select(
        "view_id", "ts", "user_id", "url", "status", "handle", "age")


# The ten most viewed urls, ties by url.
TOP_URLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, url) AS INT) AS rank, url, views
FROM (SELECT url, count(*) AS views FROM page_views GROUP BY url ORDER BY views DESC, url LIMIT 10)
"""


def top_urls(df: DataFrame, k: int = 10) -> DataFrame:
    counts = df.groupBy("url").agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.col("views").desc(), F.col("url").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "views")


def most_recent(df: DataFrame, k: int = 10) -> DataFrame:
    return df.orderBy(F.col("ts").desc(), F.col("view_id").desc()).limit(k)


def table_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and smallest and largest value of every column.

    Every column is counted by itself, in a pass that reads only that column.
    Numbers are written as plain decimals.
    """
    def render(c, f):
        if isinstance(f.dataType, T.TimestampType):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.regexp_replace(F.format_string("%.15f", c.cast("double")), r"(\.\d+?)0+$", "$1")
        return c.cast("string")

    def one(f):
        values = df.select(F.col(f"`{f.name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        count = lambda keep: F.coalesce(F.sum(F.when(keep, F.col("n"))), F.lit(0))
        found = values.agg(count(F.lit(True)).alias("rows"), count(F.col("v").isNull()).alias("nulls"),
                           F.count("v").alias("distinct_values"), F.min("v").alias("low"), F.max("v").alias("high"))
        shown = lambda c: F.when(F.col(c).isNotNull(), render(F.col(c), f))
        return found.select(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows", "nulls",
                            "distinct_values", shown("low").alias("min_value"), shown("high").alias("max_value"))

    return reduce(DataFrame.unionByName, [one(f) for f in df.schema.fields])


def checkout_funnel(df: DataFrame) -> DataFrame:
    """Distinct (member, UTC day) pairs reaching each funnel step at strictly increasing times.

    Each step keeps the earliest qualifying time per pair (optimal for the
    next step) through a join with the previous step's per-pair table and a
    min aggregation, so hot members are combined map-side.
    """
    spark = df.sparkSession
    page = F.col("page")
    steps = [(1, "/home", page == "/home"), (2, "/product/", page.startswith("/product/")),
             (3, "/cart", page == "/cart"), (4, "/checkout", page == "/checkout"),
             (5, "/checkout/done", page == "/checkout/done")]
    v = df.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("ts").alias("day"), "ts", page_of("url").alias("page"))
    reached, counts = None, []
    for k, _, cond in steps:
        rows = v.where(cond).select("user_id", "day", "ts")
        if reached is not None:
            rows = rows.join(reached, ["user_id", "day"]).where(F.col("ts") > F.col("_t")).drop("_t")
        reached = rows.groupBy("user_id", "day").agg(F.min("ts").alias("_t"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).select(F.lit(k).alias("step"), "users"))
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    names = spark.createDataFrame([(k, name) for k, name, _ in steps], "step int, page string")
    out = names.join(F.broadcast(all_counts), "step", "left").select(
        "step", "page", F.coalesce("users", F.lit(0).cast("bigint")).alias("users"))
    first = F.first(F.when(F.col("step") == 1, F.col("users")), ignorenulls=True).over(
        Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.select("step", "page", "users", F.try_divide(F.col("users"), first).alias("rate"))


def sessionize(df: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Batch sessions per member: a gap above ``gap_seconds`` starts a new session.

    Uses the first-received copy of each view. Returns one row per view with
    its session start.
    """
    rows = first_copy_per_view(df).where(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy("ts", "view_id")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    flagged = rows.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.withColumn("session_start", F.min("ts").over(Window.partitionBy("user_id", "_sid")))


def sessions_summary(df: DataFrame, gap_seconds: int = 10) -> DataFrame:
    s = sessionize(df, gap_seconds)
    return s.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_distinct("view_id").alias("events")
    ).withColumn("duration_ms", F.expr("(unix_micros(session_end) - unix_micros(session_start)) div 1000"))


def nested_reshape(df: DataFrame) -> DataFrame:
    request = F.struct("url", "status", "latency_ms")
    client = F.map_filter(F.create_map(F.lit("zip"), F.col("zip_code").cast("string"), F.lit("variant"), F.col("variant")),
                          lambda k, v: v.isNotNull())
    tags = F.map_concat(F.map_filter(client, lambda k, v: k != "agent_len"),
                        F.create_map(F.lit("agent_len"), F.length("user_agent").cast("string")))
    shaped = df.select("view_id", request.alias("request"), client.alias("client"), tags.alias("tags"))
    return shaped.select("view_id", "request", "client", "tags", F.col("request.status").alias("flat_status"),
                         F.col("client")["zip"].alias("flat_zip"))


# --------------------------------------------------------------------------- latency distributions

def histogram(df: DataFrame, column: str = "latency_ms", buckets: int = 20) -> DataFrame:
    """Equal-width buckets between min and max; only the last bucket includes its upper edge."""
    spark = df.sparkSession
    vals = df.select(F.col(column).alias("v")).where(F.col("v") >= 0)
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bucket int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    span = hi - lo
    width = span / buckets
    if span == 0:
        b = F.lit(buckets - 1)
    else:
        # First guess from the scaled value, then settle values lying on an edge against the very
        # edge values reported, so each bucket includes its lower edge exactly.
        guess = F.floor((F.col("v") - lo) / span * buckets)
        b = (F.when(F.col("v") >= F.lit(lo) + (guess + 1) * width, guess + 1)
             .when(F.col("v") < F.lit(lo) + guess * width, guess - 1).otherwise(guess))
        b = F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1))
    counts = vals.groupBy(b.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    idx = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    out = idx.join(F.broadcast(counts), "bucket", "left")
    return out.select(
        "bucket", (F.lit(lo) + F.col("bucket") * width).alias("lower"),
        F.when(F.col("bucket") == buckets - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bucket") + 1) * width).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


def histogram_given(df: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Counts in given buckets [e_i, e_i+1), the last one closed; values outside are left out."""
    spark = df.sparkSession
    v = F.col(column)
    cond = None
    for i in range(len(edges) - 1):
        inside = (v >= edges[i]) & ((v < edges[i + 1]) if i < len(edges) - 2 else (v <= edges[i + 1]))
        cond = F.when(inside, i) if cond is None else cond.when(inside, i)
    counts = df.select(cond.alias("bucket")).where(F.col("bucket").isNotNull()).groupBy("bucket").count()
    idx = spark.createDataFrame([(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
                                "bucket int, lower double, upper double")
    return idx.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


def kernel_density(df: DataFrame, points=None, bandwidth: float = 10.0, column: str = "latency_ms") -> DataFrame:
    """Gaussian kernel density at fixed points, as one aggregation with a running sum per point."""
    points = [float(x) for x in (points if points is not None else range(0, 501, 10))]
    v = F.col(column)
    rows = df.where(v >= 0)
    sums = [F.sum(F.exp(-0.5 * F.pow((F.lit(x) - v) / bandwidth, 2))).alias(f"_k{i}") for i, x in enumerate(points)]
    one = rows.agg(F.count(F.lit(1)).alias("_n"), *sums)
    norm = F.col("_n") * bandwidth * math.sqrt(2 * math.pi)
    entries = [F.struct(F.lit(x).alias("x"), (F.col(f"_k{i}") / norm).alias("density")) for i, x in enumerate(points)]
    return one.select(F.inline(F.array(*entries)))


def quantile_bins(df: DataFrame, splits=(0.0, 50.0, 100.0, 200.0, 500.0, float("inf")), threshold: float = 100.0,
                  buckets: int = 10) -> DataFrame:
    rows = df.where(F.col("latency_ms") >= 0).select("view_id", "latency_ms")
    q = QuantileDiscretizer(numBuckets=buckets, inputCol="latency_ms", outputCol="_q", relativeError=1e-4).fit(rows)
    out = q.transform(rows)
    out = Binarizer(threshold=threshold, inputCol="latency_ms", outputCol="_f").transform(out)
    out = Bucketizer(splits=list(splits), inputCol="latency_ms", outputCol="_s").transform(out)
    return out.select("view_id", "latency_ms", F.col("_q").cast("int").alias("quantile_bin"),
                      F.col("_f").cast("int").alias("fixed_bin"), F.col("_s").cast("int").alias("split_bin"))


def scale_impute(df: DataFrame) -> DataFrame:
    """Fill missing and sentinel latencies with the exact lower median, then standardise and min-max scale."""
    lat = valid_latency()
    fill = global_lower_median(df.select(lat.alias("_v")), "_v")
    filled = df.select("view_id", F.coalesce(lat, F.lit(fill)).cast("double").alias("filled"),
                       lat.isNull().alias("was_missing"))
    s = filled.agg(F.avg("filled").alias("mean"), F.stddev_samp("filled").alias("sd"),
                   F.min("filled").alias("lo"), F.max("filled").alias("hi")).first()
    standard = (F.col("filled") - F.lit(s["mean"])) / F.lit(s["sd"]) if s["sd"] else F.lit(None).cast("double")
    if s["hi"] is not None and s["hi"] != s["lo"]:
        minmax = (F.col("filled") - F.lit(s["lo"])) / F.lit(s["hi"] - s["lo"])
    else:
        minmax = F.lit(0.5)
    return filled.select("view_id", "filled", "was_missing", standard.alias("standard"), minmax.alias("minmax"))


@F.pandas_udf(T.DoubleType())
def _standardize(x: pd.Series, mean: pd.Series, sd: pd.Series, n: pd.Series) -> pd.Series:
    z = (x - mean) / sd
    return z.where((n >= 2) & sd.notna() & (sd != 0))


def zscore(df: DataFrame) -> DataFrame:
    """Per-url standard scores: statistics by aggregation, the score by an Arrow-batched function.

    Each row's score depends only on its own columns, so it does not matter
    how rows are cut into batches.
    """
    rows = df.where(F.col("latency_ms") >= 0).select("view_id", "url", "latency_ms")
    stats = rows.groupBy("url").agg(F.avg("latency_ms").alias("_mean"), F.stddev_samp("latency_ms").alias("_sd"),
                                    F.count(F.lit(1)).alias("_n"))
    j = rows.join(stats, "url")
    return j.select("view_id", "url", "latency_ms", _standardize("latency_ms", "_mean", "_sd", "_n").alias("z"))
