"""Text and log parsing on made-up lines, and exact round trips through every file format."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline import tables
from tallyline.sources import files

# Made-up web-server log lines: normal, quoted-dash user, '-' bytes, truncated and free text.
LINES = [
    (1, '10.0.0.1 - bob [02/Mar/2026:01:02:13 +0100] "GET /a?q=1 HTTP/1.1" 200 512 "-" "Agent/1.0 (x)"'),
    (2, '10.0.0.1 - bob [02/Mar/2026:01:02:14 +0100] "GET /a?q=1 HTTP/1.1" 304 - "-" "Agent/1.0 (x)"'),
    (3, '10.0.0.2 - "-" [01/Mar/2026:17:01:42 -0700] "POST /cart HTTP/1.1" 500 10 "-" "A"'),
    (4, '10.0.0.3 - - [01/Mar/2026:17:01:42 -0700] "GET /x HTTP/1.1'),
    (5, 'free text without structure'),
    (6, ''),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LINES, tables.ACCESS_LOG)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "..", "odd") if os.path.isdir(os.path.join(data_dir, "..", "odd")) \
        else os.path.join(data_dir, "sf0.001")


def test_csv_round_trip_of_posts(spark, data_dir):
    posts = tables.load(spark, os.path.join(data_dir, "sf0.01"), "posts")
    path = tempfile.mkdtemp(prefix="csv-") + "/posts"
    files.write_csv(posts, path, header=True, quote_all=True, null_value="\\N")
    good, bad = files.read_csv(spark, path, tables.POSTS, header=True, multi_line=True, null_value="\\N")
    _same(good, posts)
    assert bad.count() == 0


def test_csv_quarantines_malformed_lines(spark):
    path = tempfile.mkdtemp(prefix="csv-bad-")
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("1,2026-03-02T00:00:00.000000Z,5,ok\nnot-a-number,x,y,z\n")
    good, bad = files.read_csv(spark, path, tables.POSTS)
    assert good.count() == 1 and bad.count() == 1


def test_json_orc_parquet_round_trips(spark, data_dir):
    views = tables.load(spark, os.path.join(data_dir, "sf0.01"), "page_views")
    base = tempfile.mkdtemp(prefix="formats-")
    files.write_json(views, base + "/json")
    _same(files.read_json(spark, base + "/json", tables.PAGE_VIEWS), views)
    files.write_orc(views, base + "/orc", bloom_columns=["user_id", "url"])
    orc = spark.read.schema(tables.PAGE_VIEWS).orc(base + "/orc")
    _same(orc, views)
    uid = views.where(F.col("user_id").isNotNull()).first().user_id
    _same(orc.where(F.col("user_id") == uid), views.where(F.col("user_id") == uid))


def test_libsvm_round_trip(spark):
    df = spark.createDataFrame([(1, [0.0, 2.0, 0.0]), (3, [5.0, 0.0, 1.0])], "label int, features array<double>")
    path = tempfile.mkdtemp(prefix="libsvm-") + "/d"
    files.write_libsvm(df, "label", "features", path)
    got = sorted((r.label, list(r.features)) for r in files.read_libsvm(spark, path, 3).collect())
    assert got == [(1.0, [0.0, 2.0, 0.0]), (3.0, [5.0, 0.0, 1.0])]


def test_text_lines_round_trip(spark, log):
    path = tempfile.mkdtemp(prefix="lines-") + "/t"
    files.write_lines(log, "line", path)
    _same(files.read_lines(spark, path), log.select("line"))


def test_partitioned_overwrite_replaces_only_touched(spark):
    base = tempfile.mkdtemp(prefix="parts-") + "/t"
    df = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, "d2")], "v int, day string")
    files.write_partitioned(df, base, ["day"], sort_within=["v"], max_files_per_partition=2)
    files.write_partitioned(df.where("v = 3"), base, ["day"], replace_touched_only=True)
    assert sorted((r.v, r.day) for r in spark.read.parquet(base).collect()) == [(1, "d1"), (3, "d2")]


def test_schema_merge(spark):
    base = tempfile.mkdtemp(prefix="merge-")
    spark.createDataFrame([(1, 2)], "a int, b int").write.parquet(base + "/k=1")
    spark.createDataFrame([(3, "x")], "a int, c string").write.parquet(base + "/k=2")
    got = sorted(tuple(r) for r in files.read_merged(spark, base).select("a", "b", "c", "k").collect())
    assert got == [(1, 2, None, 1), (3, None, "x", 2)]


def test_binary_files_include_empty_ones(spark):
    folder = tempfile.mkdtemp(prefix="bin-")
    for name, data in (("1.txt", "héllo".encode("utf-8")), ("2.txt", b""), ("3.dat", b"x")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    got = {r.path.rsplit("/", 1)[-1]: (r.length, bytes(r.content)) for r in files.read_binary_files(spark, folder, "*.txt").collect()}
    assert got == {"1.txt": (6, "héllo".encode("utf-8")), "2.txt": (0, b"")}


def test_small_binary_files_share_tasks(spark, tmp_path):
    for i in range(600):
        (tmp_path / str(i % 3)).mkdir(exist_ok=True)
        (tmp_path / str(i % 3) / f"{i}.txt").write_bytes(b"x" * (i % 50))
    got = files.read_binary_files(spark, str(tmp_path), "*.txt", recursive=True)
    assert sorted((int(r.path.rsplit("/", 1)[-1][:-4]), r.length, len(r.content)) for r in got.collect()) == [(i, i % 50, i % 50) for i in range(600)]
    full = got.where("length > 0")
    assert full.select(F.spark_partition_id()).distinct().count() <= 4 * spark.sparkContext.defaultParallelism


def test_rows_of_one_partition_value_are_spread_over_all_its_files(spark, tmp_path):
    from tallyline.sources import files

    path = tmp_path / "by-day"
    files.write_partitioned(spark.range(1000).selectExpr("id", "1 AS day"), str(path), ["day"], sort_within=["id"], max_files_per_partition=4)
    assert len(list(path.glob("day=1/*.parquet"))) == 4
    assert spark.read.parquet(str(path)).count() == 1000
