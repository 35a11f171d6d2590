"""Small made-up tables for cases that whole tables rarely show."""

import datetime as dt

from pyspark.sql import functions as F

from tallyline.operators import ml, views
from tallyline.sources import files
from tallyline.streaming import jobs
from tallyline.tables import PAGE_VIEWS


def page_views(spark, rows):
    """Rows of (view_id, second, received second, user); the other columns are the same everywhere."""
    at = lambda s: dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    common = {"url": "/home", "status": 200, "zip_code": 1, "variant": "A", "latency_ms": 1.0, "referrer": None, "user_agent": "x"}
    return spark.createDataFrame([tuple({"view_id": v, "ts": at(s), "received_at": at(r), "user_id": u, **common}[f.name] for f in PAGE_VIEWS)
                                  for v, s, r, u in rows], PAGE_VIEWS)


def test_libsvm_text_leaves_out_zeros(spark, tmp_path):
    df = spark.createDataFrame([(3.0, [0.0, 2.0, 0.0]), (1.0, [0.0, 0.0, 0.0])], "y double, x array<double>")
    files.write_libsvm(df.coalesce(1), "y", "x", str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["3.0 2:2.0", "1.0"]
    assert {(r.label, tuple(r.features)) for r in files.read_libsvm(spark, str(tmp_path / "out"), 3).collect()} == {
        (3.0, (0.0, 2.0, 0.0)), (1.0, (0.0, 0.0, 0.0))}


def test_profile_writes_plain_decimals(spark):
    df = spark.createDataFrame([(12345678.5, "b"), (0.0001, None), (12345678.5, "a")], "x double, s string")
    got = {r.column_name: tuple(r)[2:] for r in views.table_profile(df).collect()}
    assert got == {"x": (3, 0, 2, "0.0001", "12345678.5"), "s": (3, 1, 2, "a", "b")}


def test_draws_do_not_depend_on_partitions(spark):
    df = spark.range(2000).withColumn("status", F.lit(304))
    one, other = (views.stratified_sample(d, {304: 0.1}) for d in (df.coalesce(1), df.repartition(7)))
    ids = {r.id for r in one.collect()}
    assert ids == {r.id for r in other.collect()} and 140 < len(ids) < 260
    parts = [{r.id for r in views.weighted_split(d).where("part = 'test'").collect()} for d in (df.coalesce(1), df.repartition(7))]
    assert parts[0] == parts[1] and 320 < len(parts[0]) < 480


def test_sessions_take_the_first_delivery_of_a_view(spark, tmp_path):
    rows = [(1, 0, 0, 7), (2, 8, 8, 7), (3, 30, 30, 7), (4, 31, 40, 7), (4, 31, 35, None), (5, 32, 33, 7), (5, 32, 50, 8)]
    page_views(spark, rows).write.parquet(str(tmp_path / "in"))
    got = jobs.sessions(spark, str(tmp_path / "in"), str(tmp_path / "work")).select("user_id", "events", "duration_ms").collect()
    assert sorted(map(tuple, got)) == [(7, 2, 2000), (7, 2, 8000)]


def test_funnel_without_a_first_step(spark):
    df = page_views(spark, [(1, 0, 0, 7)]).withColumn("url", F.lit("/cart"))
    assert [(r.users, r.rate) for r in views.checkout_funnel(df).collect()] == [(0, None)] * 5


def test_clusters_ignore_missing_labels(spark):
    rows = [(i, [float(i % 2) * 9, i / 10], i % 2) for i in range(8)] + [(8, [0.0, 0.1], None), (9, None, 1)]
    got = {r.vec_id: r.cluster for r in ml.cluster_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == 10 and got[9] is None and len({c for c in got.values() if c is not None}) == 2
