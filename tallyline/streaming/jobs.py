"""Structured Streaming jobs over arriving page-view, post and log files.

Each job reads its sources with declared schemas, keeps its state bounded by
an event-time watermark longer than any lateness in the feed (3 hours), and
writes through an idempotent sink under ``work``; the returned DataFrame is
the final result read back from that sink.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import tables
from tallyline.operators.text import split_tokens
from tallyline.streaming.runner import (has_batches, BATCH_COLUMN, batch_writer, file_stream, latest_per_key,
                                        read_batches, run_available)

LATENESS = "3 hours"
ALL_FILES = 2**31 - 1  # in one batch
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _dirs(work: str, name: str) -> tuple[str, str]:
    base = f"{work.rstrip('/')}/{name}"
    return f"{base}/checkpoint", f"{base}/out"


def _views(spark: SparkSession, source: str) -> DataFrame:
    return file_stream(spark, source, tables.PAGE_VIEWS)


def _micros(spark: SparkSession, *spans: str) -> tuple[int, ...]:
    """Lengths of spans of time in microseconds."""
    return tuple(spark.range(1).select(*[F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL {x})") for x in spans]).first())


# --------------------------------------------------------------------------- ingest and lookups

def ingest_successful_views(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append views with status 200-399, five columns, to a folder; exactly once across restarts
    (the file sink commits each batch in its own log)."""
    kept = (_views(spark, source).where(F.col("status").between(200, 399))
            .select("view_id", "ts", "user_id", "url", "status"))
    q = (kept.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink)


def member_lookup(spark: SparkSession, source: str, members: DataFrame, work: str) -> DataFrame:
    """Stream-static left join: every streamed view once, with the member's name and handle."""
    dim = members.select(F.col("member_id").alias("user_id"), "name", "handle")
    joined = _views(spark, source).select("view_id", "ts", "user_id").join(dim, "user_id", "left")
    ckpt, out = _dirs(work, "member-lookup")
    run_available(joined.select("view_id", "ts", "user_id", "name", "handle"), ckpt, out, mode="append")
    return read_batches(spark, out).drop(BATCH_COLUMN)


def view_post_matches(spark: SparkSession, view_source: str, post_source: str, work: str,
                      within: str = "10 minutes") -> DataFrame:
    """Stream-stream join: views by a member within ``within`` after one of their posts.

    Time is cut into slots of that length. A post can only match views of its own
    slot and the next, so a busy member's views are not compared with all their posts.
    The slots carry the watermark, so the state drops whole slots that are over
    without looking at their rows.
    """
    length, = _micros(spark, within)
    slot = lambda time, *spans: F.window(time, *[f"{n} microseconds" for n in spans]).alias("slot")
    # a stream can have one event time only: from here on, that of the slot
    plain = lambda time: F.col(time).alias(time, metadata={})
    v = (_views(spark, view_source).where(F.col("user_id").isNotNull()).withWatermark("ts", LATENESS)
         .select("view_id", "user_id", "ts", slot("ts", length))
         .select("view_id", "user_id", plain("ts"), F.window_time("slot").alias("view_slot")))
    p = (file_stream(spark, post_source, tables.POSTS).where(F.col("author_id").isNotNull()).withWatermark("posted_at", LATENESS)
         .select("post_id", "author_id", "posted_at", slot("posted_at", 2 * length, length))  # ends with its own slot and the next
         .select("post_id", "author_id", plain("posted_at"), F.window_time("slot").alias("post_slot")))
    cond = F.expr(f"user_id = author_id AND view_slot = post_slot AND posted_at <= ts AND ts < posted_at + INTERVAL {within}")
    joined = v.join(p, cond, "inner").select("view_id", "post_id", "user_id", "ts", "posted_at")
    ckpt, out = _dirs(work, "view-post-join")
    run_available(joined, ckpt, out, mode="append")
    return read_batches(spark, out).drop(BATCH_COLUMN)


# --------------------------------------------------------------------------- word streams

def word_counts(spark: SparkSession, source: str, work: str) -> DataFrame:
    posts = file_stream(spark, source, tables.POSTS)
    counts = (posts.where(F.col("text").isNotNull()).select(F.explode(split_tokens("text")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    ckpt, out = _dirs(work, "word-count")
    run_available(counts, ckpt, out)
    return latest_per_key(read_batches(spark, out), ["word"])


def recoverable_word_counts(spark: SparkSession, source: str, work: str, exclusions=("a", "b", "c")) -> DataFrame:
    """Running counts per token with an exclusion flag, resumable from the checkpoint under ``work``.

    Call again after new files arrive (or after a stop): completed batches are
    not recounted, and a batch cut short is replayed into the same folder.
    The running tally of excluded tokens is the sum of the excluded counts.
    """
    posts = file_stream(spark, source, tables.POSTS)
    tokens = posts.where(F.col("text").isNotNull()).select(F.explode(split_tokens("text")).alias("word"))
    counts = (tokens.withColumn("excluded", F.col("word").isin(list(exclusions)))
              .groupBy("word", "excluded").agg(F.count(F.lit(1)).alias("count")))
    ckpt, out = _dirs(work, "recoverable-word-count")
    run_available(counts, ckpt, out)
    return latest_per_key(read_batches(spark, out), ["word", "excluded"])


def excluded_tally(counts: DataFrame) -> DataFrame:
    return counts.where("excluded").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("excluded_tokens"))


def seeded_word_counts(spark: SparkSession, source: str, initial: DataFrame, work: str) -> DataFrame:
    """Running word counts that start from ``initial`` (word, count) instead of zero.

    The initial counts are written under ``work`` before the stream begins and seed the state in its
    first batch. A restarted stream has them in its state and doesn't read ``initial`` again.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    ckpt, out = _dirs(work, "seeded-word-count")
    seeds = f"{work.rstrip('/')}/seeded-word-count/initial"
    if not has_batches(spark, ckpt):
        batch_writer(seeds)(initial.select("word", F.col("count").cast("bigint")), 0)
    seeds += f"/{BATCH_COLUMN}=0"
    posts = file_stream(spark, source, tables.POSTS)
    tokens = posts.where(F.col("text").isNotNull()).select(F.explode(split_tokens("text")).alias("word"),
                                                           F.lit(1).cast("bigint").alias("count"), F.lit(True).alias("streamed"))
    earlier = file_stream(spark, seeds, WORD_COUNTS, files_per_batch=ALL_FILES).withColumn("streamed", F.lit(False))
    counts = earlier.unionByName(tokens).groupBy("word").agg(F.sum("count").alias("count"), F.bool_or("streamed").alias("streamed"))
    run_available(counts.where("streamed").select("word", "count"), ckpt, out)
    streamed = latest_per_key(read_batches(spark, out), ["word"])
    untouched = spark.read.schema(WORD_COUNTS).parquet(seeds).join(streamed.select("word"), "word", "left_anti")
    return streamed.unionByName(untouched)


def sentiment_top(spark: SparkSession, source: str, lexicon: DataFrame, work: str, k: int = 5) -> DataFrame:
    """Exact-token lexicon hits counted over the post stream; the k highest count x weight."""
    posts = file_stream(spark, source, tables.POSTS)
    tokens = posts.where(F.col("text").isNotNull()).select(F.explode(split_tokens("text")).alias("word"))
    hits = tokens.join(F.broadcast(lexicon.select("word", "weight")), "word").groupBy("word", "weight").agg(
        F.count(F.lit(1)).alias("count"))
    ckpt, out = _dirs(work, "sentiment")
    run_available(hits, ckpt, out)
    final = latest_per_key(read_batches(spark, out), ["word", "weight"])
    scored = final.select("word", "count", "weight", (F.col("count") * F.col("weight")).cast("bigint").alias("score"))
    top = scored.orderBy(F.col("score").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count", "weight", "score")


def grep_count(spark: SparkSession, log_source: str, post_source: str, work: str, needle: str = "checkout") -> DataFrame:
    """Merge the log-line and post streams and count all items and those containing ``needle``."""
    lines = file_stream(spark, log_source, tables.ACCESS_LOG).select(F.col("line").alias("item"))
    texts = file_stream(spark, post_source, tables.POSTS).select(F.col("text").alias("item"))
    merged = lines.unionByName(texts).where(F.col("item").isNotNull())
    agg = merged.agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("item").contains(needle)).alias("matches"))
    ckpt, out = _dirs(work, "grep")
    run_available(agg, ckpt, out, mode="complete")
    rows = read_batches(spark, out)
    return rows.agg(F.max_by(F.struct("items", "matches"), BATCH_COLUMN).alias("_r")).select("_r.*")


def batch_url_counts(spark: SparkSession, source: str, work: str, use_sql: bool = True) -> DataFrame:
    """Views per url within each micro-batch, computed by SQL or the DataFrame API on the batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        if use_sql:
            view = f"_batch_views_{batch_id}"
            batch.createOrReplaceTempView(view)
            return batch.sparkSession.sql(f"SELECT url, count(*) AS views FROM {view} GROUP BY url")
        return batch.groupBy("url").agg(F.count(F.lit(1)).alias("views"))

    ckpt, out = _dirs(work, "batch-counts")
    run_available(_views(spark, source).select("url"), ckpt, out, mode="append", transform=per_batch)
    return read_batches(spark, out).select(BATCH_COLUMN, "url", "views")


# --------------------------------------------------------------------------- event-time windows

def _window_steps(spark: SparkSession, size: str, slide: str) -> str:
    """The longest span that divides both the size and the slide of windows: all of it lies in the same windows."""
    return f"{math.gcd(*_micros(spark, size, slide))} microseconds"


def _window_start(size: str, slide: str):
    """Each window that holds a step, one row per window."""
    return F.window("step", size, slide).start.alias("window_start")


def window_counts(spark: SparkSession, source: str, work: str, size: str, slide: str | None = None,
                  keys=("url",), name: str = "windows") -> DataFrame:
    """Rows per key in event-time windows (start inclusive, end exclusive), state bounded by the watermark.

    The stream counts each view once, in its step of time; sliding windows are summed up from these steps.
    """
    slide = slide or size
    step = F.window("ts", _window_steps(spark, size, slide)).alias("w")
    counts = _views(spark, source).withWatermark("ts", LATENESS).groupBy(step, *keys).agg(F.count(F.lit(1)).alias("views"))
    ckpt, out = _dirs(work, name)
    run_available(counts.select(F.col("w.start").alias("step"), *keys, "views"), ckpt, out)
    windows = latest_per_key(read_batches(spark, out), ["step", *keys]).groupBy(_window_start(size, slide), *keys).agg(F.sum("views").alias("views"))
    return windows.select("window_start", F.expr(f"window_start + INTERVAL {size}").alias("window_end"), *keys, "views")


def zip_error_windows(spark: SparkSession, source: str, work: str, size: str = "30 seconds",
                      slide: str = "2 seconds", threshold: float = 0.05) -> DataFrame:
    """Share of failed views per zip code and sliding window, summed up from steps that the stream counts."""
    step = F.window("ts", _window_steps(spark, size, slide)).alias("w")
    counts = (_views(spark, source).withWatermark("ts", LATENESS).groupBy(step, "zip_code")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") != 200).alias("errors")))
    ckpt, out = _dirs(work, "zip-errors")
    run_available(counts.select(F.col("w.start").alias("step"), "zip_code", "total", "errors"), ckpt, out)
    final = latest_per_key(read_batches(spark, out), ["step", "zip_code"]).groupBy(_window_start(size, slide), "zip_code").agg(
        F.sum("total").alias("total"), F.sum("errors").alias("errors"))
    ratio = F.col("errors") / F.col("total")
    return final.select("window_start", "zip_code", "total", "errors", ratio.alias("error_ratio"),
                        (ratio > threshold).alias("flagged"))


def active_users(spark: SparkSession, source: str, work: str, size: str = "15 seconds",
                 slide: str = "2 seconds") -> DataFrame:
    """Exact distinct users per sliding window: the stream keeps one state row per step of time and user.

    A user counts in a window at their first step in it, which is the one whose previous step lies before
    the window. So windows need no list of their users. Steps are compared within blocks of windows that
    start near each other, so a busy user's steps are spread over tasks.
    """
    step = F.window("ts", _window_steps(spark, size, slide)).alias("w")
    per_user = _views(spark, source).withWatermark("ts", LATENESS).groupBy(step, "user_id").agg(F.count(F.lit(1)).alias("views"))
    ckpt, out = _dirs(work, "active-users")
    run_available(per_user.select(F.col("w.start").alias("step"), "user_id", "views"), ckpt, out)
    width, apart = _micros(spark, size, slide)
    block = apart * math.ceil(20 * width / apart)  # steps of the last windows are in the next block as well
    blocks = F.window("step", f"{block + width} microseconds", f"{block} microseconds").start
    rows = read_batches(spark, out).withColumn("block", blocks).repartition("block", "user_id")
    previous = F.lag("step").over(Window.partitionBy("block", "user_id").orderBy("step"))
    steps = latest_per_key(rows, ["block", "user_id", "step"]).withColumn("previous", previous)
    windows = steps.withColumn("window_start", _window_start(size, slide)).where(
        F.col("window_start").between(F.col("block"), F.col("block") + F.expr(f"INTERVAL {block - 1} microseconds")))
    first = F.col("user_id").isNotNull() & (F.col("previous").isNull() | (F.col("previous") < F.col("window_start")))
    return windows.groupBy("window_start").agg(F.count_if(first).alias("users"), F.sum("views").alias("views"))


def sessions(spark: SparkSession, source: str, work: str, gap_seconds: int = 10) -> DataFrame:
    """Per-member sessions closed by more than ``gap_seconds`` of inactivity.

    Of a view's deliveries the one received first counts; the stream keeps that
    one per view and hour of event time, bounded by the watermark. Views of known
    members are then summed up per gap-wide bucket of time, which always lies
    inside one session, and the buckets are chained.
    """
    first = F.min_by(F.struct("ts", "user_id", "received_at"), F.struct("received_at", "ts", "user_id"))
    s = _views(spark, source).withWatermark("ts", LATENESS).groupBy("view_id", F.window("ts", "1 hour").alias("w")).agg(first.alias("v"))
    ckpt, out = _dirs(work, "sessions")
    run_available(s.select("view_id", F.col("w.start").alias("hour"), "v"), ckpt, out)
    views = latest_per_key(read_batches(spark, out), ["view_id", "hour"]) \
        .groupBy("view_id").agg(F.min_by("v", "v.received_at").alias("v")).select("v.*").where(F.col("user_id").isNotNull())
    bucket = F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000))
    parts = views.groupBy("user_id", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"))
    return merge_intervals(parts, gap_seconds)


def merge_intervals(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Chain (user, first_ts, last_ts, events) pieces into sessions by the gap rule."""
    w = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    reach = F.max(F.unix_micros("last_ts")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_new", F.when(reach.isNull() | (F.unix_micros("first_ts") - reach > gap_seconds * 1_000_000), 1)
                              .otherwise(0))
    grouped = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("user_id", "_sid").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("events").alias("events"))
    return merged.select("user_id", "session_start", "session_end", "events",
                         F.expr("(unix_micros(session_end) - unix_micros(session_start)) div 1000").alias("duration_ms"))


def dedup_views(spark: SparkSession, source: str, work: str) -> DataFrame:
    """First-arrived copy per view_id with state bounded by the watermark.

    Copies of a view share its event time, so (view_id, ts) is the state key
    and the earliest received copy wins whatever batch it lands in.
    """
    firsts = (_views(spark, source).withWatermark("ts", LATENESS).groupBy("view_id", "ts")
              .agg(F.min_by(F.struct("received_at", "user_id", "url", "status"), "received_at").alias("r")))
    ckpt, out = _dirs(work, "dedup")
    run_available(firsts.select("view_id", "ts", "r.received_at", "r.user_id", "r.url", "r.status"), ckpt, out)
    return latest_per_key(read_batches(spark, out), ["view_id", "ts"]).select(
        "view_id", "ts", "received_at", "user_id", "url", "status")


def late_window_counts(spark: SparkSession, source: str, work: str, delay_minutes: int = 10,
                       size: str = "1 minute") -> tuple[DataFrame, DataFrame]:
    """Per-url one-minute counts where each micro-batch drops rows behind the watermark in force:
    the latest event time of all earlier batches minus the delay. Returns (counts, dropped per batch).

    Each batch records its own latest event time next to its counts, so the
    watermark of a replayed batch is rebuilt from the sink and the result does
    not depend on restarts.
    """
    ckpt, out = _dirs(work, "late-counts")
    seen: dict = {}  # latest event time (µs) per completed batch; rebuilt from the sink on (re)start

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        sp = batch.sparkSession
        if not seen:
            if has_batches(sp, out):
                for r in sp.read.parquet(out).groupBy(BATCH_COLUMN).agg(F.max("_batch_max_us")).collect():
                    seen[r[0]] = r[1]
        earlier = [m for b, m in seen.items() if b < batch_id and m is not None]
        if earlier:
            late = F.unix_micros("ts") < F.lit(max(earlier) - delay_minutes * 60_000_000)
        else:
            late = F.lit(False)
        tagged = batch.select("ts", "url", late.alias("_late"))
        batch_max = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        seen[batch_id] = batch_max
        counted = (tagged.where(~F.col("_late")).groupBy(F.window("ts", size).start.alias("window_start"), "url")
                   .agg(F.count(F.lit(1)).alias("views")))
        dropped = tagged.where("_late").agg(F.count(F.lit(1)).alias("views")).select(
            F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("string").alias("url"), "views")
        return (counted.withColumn("_dropped", F.lit(False)).unionByName(dropped.withColumn("_dropped", F.lit(True)))
                .withColumn("_batch_max_us", F.lit(batch_max).cast("bigint")))

    run_available(_views(spark, source), ckpt, out, mode="append", transform=per_batch)
    rows = read_batches(spark, out)
    counts = rows.where(~F.col("_dropped")).groupBy("window_start", "url").agg(F.sum("views").alias("views"))
    dropped = rows.where("_dropped").select(BATCH_COLUMN, F.col("views").alias("dropped"))
    return counts, dropped


# --------------------------------------------------------------------------- running statistics

def _t_two_sided_p(t: float, df: float) -> float:
    """Two-sided Student t tail probability via the regularized incomplete beta function."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    x = df / (df + t * t)
    return _betainc(df / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1 - x) / b


def _beta_cf(a: float, b: float, x: float, iters: int = 300, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c if abs(c) > tiny else 1.0 + num / tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c if abs(c) > tiny else 1.0 + num / tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def welch_test(spark: SparkSession, source: str, work: str, arms=("A", "B")) -> DataFrame:
    """Running per-arm count, mean and variance over the stream; Welch's t-test on the final state."""
    rows = _views(spark, source).where(F.col("variant").isin(list(arms)) & (F.col("latency_ms") >= 0))
    stats = rows.groupBy("variant").agg(F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean"),
                                        F.var_samp("latency_ms").alias("var"))
    ckpt, out = _dirs(work, "welch")
    run_available(stats, ckpt, out)
    final = {r["variant"]: r for r in latest_per_key(read_batches(spark, out), ["variant"]).collect()}
    a, b = final.get(arms[0]), final.get(arms[1])
    schema = ("n_a bigint, n_b bigint, mean_a double, mean_b double, var_a double, var_b double, "
              "t double, df double, p_value double")
    if a is None or b is None:
        return spark.createDataFrame([], schema)
    if min(a["n"], b["n"]) < 2 or not a["var"] + b["var"]:  # no spread to test against
        return spark.createDataFrame([(a["n"], b["n"], a["mean"], b["mean"], a["var"], b["var"], None, None, None)], schema)
    se2 = a["var"] / a["n"] + b["var"] / b["n"]
    t = (a["mean"] - b["mean"]) / math.sqrt(se2)
    dof = se2 ** 2 / ((a["var"] / a["n"]) ** 2 / (a["n"] - 1) + (b["var"] / b["n"]) ** 2 / (b["n"] - 1))
    return spark.createDataFrame([(a["n"], b["n"], a["mean"], b["mean"], a["var"], b["var"], t, dof,
                                   _t_two_sided_p(t, dof))], schema)
