"""Clickstream queries bound to a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import session as S
from tallyline import tables
from tallyline.operators import joins, ordering, sketches, visits
from tallyline.operators import views as ops
from tallyline.sources import files


def _views(spark: SparkSession, folder: str) -> DataFrame:
    S.use_utc(spark)
    return tables.load(spark, folder, "page_views")


def url_traffic_stats(spark, folder):
    return ops.traffic_stats(_views(spark, folder))


def zip_distinct_users(spark, folder):
    return ops.zip_distinct(_views(spark, folder))


def url_approx_stats(spark, folder):
    return ops.approx_stats(_views(spark, folder))


def status_class_pivot(spark, folder):
    return ops.status_pivot(_views(spark, folder))


def latency_statistics(spark, folder):
    return ops.latency_statistics(_views(spark, folder))


def view_calendar_parts(spark, folder):
    return ops.calendar_parts(_views(spark, folder))


def url_daily_report(spark, folder):
    return ops.daily_report(_views(spark, folder))


def url_median_latency(spark, folder):
    return ops.median_latency(_views(spark, folder))


def url_index_encoding(spark, folder):
    return ops.index_encoding(_views(spark, folder))


def url_query_params(spark, folder):
    return ops.query_params(_views(spark, folder))


def url_canonicalize(spark, folder):
    return ops.canonicalize(spark, _views(spark, folder))


def error_view_filter(spark, folder):
    return ops.error_views(_views(spark, folder))


def view_distinct_rows(spark, folder):
    return ops.first_copy_per_view(_views(spark, folder))


def view_stratified_sample(spark, folder):
    return ops.stratified_sample(_views(spark, folder))


def view_weighted_split(spark, folder):
    return ops.weighted_split(_views(spark, folder))


def view_member_enrich(spark, folder):
    return ops.member_enrich(_views(spark, folder), tables.load(spark, folder, "members"))


def top_urls(spark, folder):
    return ops.top_urls(_views(spark, folder))


def table_profile(spark, folder):
    return ops.table_profile(_views(spark, folder))


def checkout_funnel(spark, folder):
    return ops.checkout_funnel(_views(spark, folder))


def view_nested_reshape(spark, folder):
    return ops.nested_reshape(_views(spark, folder))


def latency_histogram(spark, folder):
    return ops.histogram(_views(spark, folder))


def latency_kernel_density(spark, folder):
    return ops.kernel_density(_views(spark, folder))


def latency_quantile_bins(spark, folder):
    return ops.quantile_bins(_views(spark, folder))


def latency_scale_impute(spark, folder):
    return ops.scale_impute(_views(spark, folder))


def latency_zscore(spark, folder):
    return ops.zscore(_views(spark, folder))


def user_activity_cogroup(spark, folder):
    return joins.cogroup_lists(_views(spark, folder), tables.load(spark, folder, "ratings"), "user_id",
                               "url", "movie_id", "urls", "movies", "views", "ratings")


def view_asof_last_post(spark, folder):
    views = _views(spark, folder).where(F.col("user_id").isNotNull()).select("view_id", "user_id", "ts")
    posts = (tables.load(spark, folder, "posts").where(F.col("author_id").isNotNull())
             .select(F.col("author_id").alias("user_id"), "post_id", "posted_at"))
    return joins.asof_latest(views, posts, "user_id", "ts", "posted_at", "post_id")


def view_row_numbers(spark, folder):
    rows = _views(spark, folder).select("view_id", "received_at", "ts")
    numbered = ordering.number_rows(rows, ["received_at", "view_id", "ts"], name="row_no",
                                    previous_of="view_id", previous_name="prev_view_id")
    return numbered.select("row_no", "view_id", "received_at", "prev_view_id")


def sorted_export_order():
    return [F.col("zip_code").asc_nulls_last(), F.col("status").desc(), F.col("ts").asc(),
            F.col("view_id").asc(), F.col("received_at").asc()]


def view_sorted_export(spark, folder):
    """Number every view in the export order and write the files in that order."""
    numbered = ordering.number_rows(_views(spark, folder), sorted_export_order(), name="position", start=0)
    path = S.scratch_dir(spark, "sorted-export")
    files.write_parquet(numbered, path)
    return numbered


def view_json_roundtrip(spark, folder):
    """Write views as JSON lines with a nested client object, read back with a declared schema, flatten."""
    views = _views(spark, folder)
    nested = views.select("view_id", "ts", "received_at", "user_id", "url", "status", "latency_ms", "referrer",
                          F.struct("user_agent", "zip_code", "variant").alias("client"))
    path = S.scratch_dir(spark, "json") + "/views"
    files.write_json(nested, path)
    schema = T.StructType([f for f in tables.PAGE_VIEWS.fields if f.name not in ("user_agent", "zip_code", "variant")]
                          + [T.StructField("client", T.StructType([
                              T.StructField("user_agent", T.StringType()), T.StructField("zip_code", T.IntegerType()),
                              T.StructField("variant", T.StringType())]))])
    back = files.read_json(spark, path, schema)
    return back.select("view_id", "ts", "received_at", "user_id", "url", "status", "client.zip_code", "client.variant",
                       "latency_ms", "referrer", "client.user_agent")


def view_columnar_convert(spark, folder):
    """Copy views to ORC (bloom filters on user_id and url, dictionary encoding), then to Parquet."""
    base = S.scratch_dir(spark, "columnar")
    files.write_orc(_views(spark, folder), base + "/orc", bloom_columns=["user_id", "url"])
    orc = spark.read.schema(tables.PAGE_VIEWS).orc(base + "/orc")
    files.write_parquet(orc, base + "/parquet")
    return spark.read.schema(tables.PAGE_VIEWS).parquet(base + "/parquet")


def landing_source_conversion(spark, folder):
    return visits.landing_conversion(_views(spark, folder))


def latency_exit_curve(spark, folder):
    return visits.exit_curve(_views(spark, folder))


def session_exit_classifiers(spark, folder):
    return visits.exit_classifiers(_views(spark, folder))


def next_section_scorecard(spark, folder):
    return visits.section_scorecard(_views(spark, folder))


def visit_outcome_forecast(spark, folder):
    return visits.outcome_forecast(_views(spark, folder))


def rolling_active_users(spark, folder):
    """Daily, weekly and monthly active users from one stored sketch per day."""
    S.use_utc(spark)
    path = S.scratch_dir(spark, "daily-users")
    sketches.store_daily_users(tables.load(spark, folder, "events"), path)
    return sketches.rolling_users(spark, path, {"daily": 1, "weekly": 7, "monthly": 30})
