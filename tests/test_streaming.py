"""Streaming jobs over small files written by the test: results equal batch, restarts do not
double count, and late rows are dropped by the watermark of earlier batches."""

import datetime as dt
import os
import re
import tempfile
import time

from pyspark.sql import functions as F

from tallyline import tables
from tallyline.streaming import jobs


def arrive(spark, rows, schema, folder, name):
    """Write one file of rows into ``folder`` with a later modification time than earlier files."""
    path = os.path.join(folder, "_tmp_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            target = os.path.join(folder, f"{name}.parquet")
            with open(os.path.join(path, f), "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            stamp = time.time() + len(os.listdir(folder))
            os.utime(target, (stamp, stamp))
    return folder


def post(i, text_value, minute):
    return (i, dt.datetime(2026, 3, 2, 10, minute), 7, text_value)


def test_earlier_word_counts_seed_the_stream_once(spark, tmp_path, monkeypatch):
    """Words are summed up before they are sent to their counter, and none of them goes through Python."""
    plans, run = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda stream, *rest, **named: (
        plans.append(stream._jdf.queryExecution().analyzed().toString()), run(stream, *rest, **named)))
    (tmp_path / "posts").mkdir()
    source, work = str(tmp_path / "posts"), str(tmp_path / "work")
    # made-up counts and texts: a repeated word, a missing count, an empty text and a missing one
    initial = spark.createDataFrame([("a", 5), ("a", 2), ("b", None), ("old", 3), ("old", 4), ("rare", None)], "word string, count int")
    counted = lambda: sorted(((r["word"], r["count"]) for r in jobs.seeded_word_counts(spark, source, initial, work).collect()), key=repr)
    arrive(spark, [post(1, "a b  A", 0), post(2, "", 1), post(3, None, 2)], tables.POSTS, source, "p1")
    rest = [("old", 3), ("old", 4), ("rare", None)]
    assert counted() == sorted([("", 2), ("A", 1), ("a", 8), ("b", 1), *rest], key=repr)
    arrive(spark, [post(4, "b c", 3)], tables.POSTS, source, "p2")
    assert counted() == sorted([("", 2), ("A", 1), ("a", 8), ("b", 2), ("c", 1), *rest], key=repr)
    assert all("Aggregate [word" in p and "TransformWithState" not in p for p in plans)


def view(i, ts, url="/a", status=200):
    t = dt.datetime(2026, 3, 2, 0, 0) + dt.timedelta(seconds=ts)
    return (i, t, t, 1, url, status, 10001, "A", 5.0, None, "agent")


def test_late_rows_behind_the_watermark_are_dropped(spark):
    spark.conf.set("spark.tallyline.stream.files.per.batch", "1")  # the watermark moves between batches
    src = tempfile.mkdtemp(prefix="late-src-")
    work = tempfile.mkdtemp(prefix="late-work-")
    arrive(spark, [view(1, 3600), view(2, 3000)], tables.PAGE_VIEWS, src, "h1")
    # watermark in force for the second batch: 3600 s - 600 s = 3000 s
    arrive(spark, [view(3, 2999), view(4, 3000), view(5, 3700)], tables.PAGE_VIEWS, src, "h2")
    counts, dropped = jobs.late_window_counts(spark, src, work)
    assert counts.agg(F.sum("views")).first()[0] == 4
    assert dropped.agg(F.sum("dropped")).first()[0] == 1


def test_window_counts_equal_batch(spark):
    src = tempfile.mkdtemp(prefix="win-src-")
    work = tempfile.mkdtemp(prefix="win-work-")
    rows = [view(i, s) for i, s in enumerate([0, 5, 59, 60, 61, 130, 5, 3], 1)]
    arrive(spark, rows[:4], tables.PAGE_VIEWS, src, "a")
    arrive(spark, rows[4:], tables.PAGE_VIEWS, src, "b")
    got = jobs.window_counts(spark, src, work, "1 minute", name="w")
    want = spark.createDataFrame(rows, tables.PAGE_VIEWS).groupBy(F.window("ts", "1 minute").alias("w"), "url").count()
    assert sorted((r.window_start, r.views) for r in got.collect()) == \
        sorted((r.w.start, r["count"]) for r in want.collect())


def test_sliding_windows_are_put_together_from_single_steps(spark, tmp_path):
    """The stream stores a view once, however many windows it lies in."""
    (tmp_path / "source").mkdir()
    source, work = arrive(spark, [view(1, 100)], tables.PAGE_VIEWS, str(tmp_path / "source"), "v"), str(tmp_path / "work")
    found = {"windows": jobs.window_counts(spark, source, work, "10 seconds", "2 seconds"),
             "zip-errors": jobs.zip_error_windows(spark, source, work), "active-users": jobs.active_users(spark, source, work)}
    assert {name: df.count() for name, df in found.items()} == {"windows": 5, "zip-errors": 15, "active-users": 8}
    assert {name: spark.read.parquet(f"{work}/{name}/out").count() for name in found} == dict.fromkeys(found, 1)


def test_active_users_are_counted_without_listing_them_per_window(spark, tmp_path):
    (tmp_path / "source").mkdir()
    seconds = {1: range(0, 1300, 7), 2: [3, 3, 4, 299, 301, 314, 316, 598, 605], None: [1, 1, 620, 2000]}
    rows = [(i, *view(0, at)[1:3], user, *view(0, at)[4:]) for i, (user, at) in enumerate((u, at) for u, times in seconds.items() for at in times)]
    views = spark.createDataFrame(rows, tables.PAGE_VIEWS)
    source = arrive(spark, rows + [(9999, None, *rows[0][2:])], tables.PAGE_VIEWS, str(tmp_path / "source"), "v")  # one has no time
    got = jobs.active_users(spark, source, str(tmp_path / "work"))
    want = views.groupBy(F.window("ts", "15 seconds", "2 seconds").start.alias("window_start")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("views"))
    assert sorted(got.collect()) == sorted(want.collect())
    keys = [line.split("]")[0] for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert keys and all("step#" in k for k in keys if "user_id#" in k)


def test_a_busy_members_views_and_posts_are_joined_by_many_tasks(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    views = {i: at(37 * i) for i in range(300)}
    posts = {i: at(200 * i) for i in range(60)}
    named = lambda schema, **values: tuple(values.get(f.name) for f in schema)
    spark.createDataFrame([named(tables.PAGE_VIEWS, view_id=i, ts=t, user_id=7) for i, t in views.items()], tables.PAGE_VIEWS) \
        .coalesce(1).write.parquet(str(tmp_path / "views"))
    spark.createDataFrame([named(tables.POSTS, post_id=i, posted_at=t, author_id=7) for i, t in posts.items()], tables.POSTS) \
        .coalesce(1).write.parquet(str(tmp_path / "posts"))
    got = jobs.view_post_matches(spark, str(tmp_path / "views"), str(tmp_path / "posts"), str(tmp_path / "work"))
    assert sorted((r.view_id, r.post_id) for r in got.collect()) == sorted(
        (v, p) for v, t in views.items() for p, u in posts.items() if u <= t < u + dt.timedelta(minutes=10))
    assert got.select(F.input_file_name()).distinct().count() > 1


def test_joined_views_and_posts_leave_the_state_by_slot(spark, tmp_path, monkeypatch):
    plans, run = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda stream, *rest, **named: (
        plans.append(stream._jdf.queryExecution().analyzed().toString()), run(stream, *rest, **named)))
    at = lambda seconds: None if seconds is None else dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    views = [(1, 7, 100), (2, 7, 699), (3, 7, 700), (4, 7, 99), (5, None, 100), (6, 7, None), (2, 7, 699), (8, 8, 100)]
    posts = [(1, 7, 100), (2, None, 100), (3, 7, None), (1, 7, 100)]  # views and posts that come twice match each time
    named = lambda schema, **values: tuple(values.get(f.name) for f in schema)
    (tmp_path / "views").mkdir(), (tmp_path / "posts").mkdir()
    arrive(spark, [named(tables.PAGE_VIEWS, view_id=i, user_id=u, ts=at(t)) for i, u, t in views], tables.PAGE_VIEWS, str(tmp_path / "views"), "v")
    arrive(spark, [named(tables.POSTS, post_id=i, author_id=u, posted_at=at(t)) for i, u, t in posts], tables.POSTS, str(tmp_path / "posts"), "p")
    got = jobs.view_post_matches(spark, str(tmp_path / "views"), str(tmp_path / "posts"), str(tmp_path / "work"))
    assert sorted((r.view_id, r.post_id) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (2, 1), (2, 1), (2, 1)]
    assert re.search(r"view_slot#\d+-T\d+ms = post_slot#\d+-T\d+ms", plans[0])  # the slots have the watermark
