"""Sales queries bound to a folder of tables: each takes (spark, folder) and returns a DataFrame.

The yearly sales table comes from the configured database when a JDBC URL is
set (``spark.tallyline.jdbc.url`` or ``TALLYLINE_JDBC_URL``), else from the
Parquet table in the folder. Written outputs go to the configured sink folder
or to a fresh folder under the session's scratch location.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import session as S
from tallyline import tables
from tallyline.operators import brands, forecasts, purchases, vectors
from tallyline.operators import sales as ops
from tallyline.operators import sales_extra as extra
from tallyline.sources import files, jdbc
from tallyline.sources.object_store import sink_settings_from, write_headerless_csv

log = logging.getLogger(__name__)

EXPORT_RANGES = 10
EXPORT_LOWER, EXPORT_UPPER = 1901, 2021


def read_sales(spark: SparkSession, folder: str, table: str = "year_sales", partitioned: bool = False) -> DataFrame:
    """The yearly sales table with its declared schema, from the database or the folder."""
    settings = jdbc.settings_from(spark, default_table=table)
    if settings is None:
        return tables.load(spark, folder, table)
    log.info("reading %s", settings)
    if partitioned:
        return jdbc.read_table(spark, settings, tables.YEAR_SALES, partition_column="year",
                               lower=EXPORT_LOWER, upper=EXPORT_UPPER, num_partitions=EXPORT_RANGES)
    return jdbc.read_table(spark, settings, tables.YEAR_SALES)


def _sink(spark: SparkSession, purpose: str):
    settings = sink_settings_from(spark)
    if settings.folder or settings.bucket:
        return settings
    return sink_settings_from(spark, folder=S.scratch_dir(spark, purpose))


def sales_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly total per row, written as headerless CSV; returns the totals."""
    result = ops.year_totals(read_sales(spark, folder))
    report = write_headerless_csv(spark, result, _sink(spark, "year-totals"),
                                  overwrite=spark.conf.get("spark.tallyline.sink.overwrite", "false") == "true")
    log.info("year totals: %d rows in %.1f s", report["rows"], report["seconds"])
    return result


def sales_export(spark: SparkSession, folder: str, table: str = "year_sales") -> DataFrame:
    """Export all fifteen columns as headerless CSV, read in year ranges; returns the written rows."""
    source = read_sales(spark, folder, table=table, partitioned=True)
    sink = _sink(spark, "export")
    report = write_headerless_csv(spark, source, sink,
                                  overwrite=spark.conf.get("spark.tallyline.sink.overwrite", "false") == "true")
    log.info("export: %d rows in %.1f s to %s", report["rows"], report["seconds"], sink.uri())
    good, _ = files.read_csv(spark, sink.uri(), tables.YEAR_SALES)
    return good


def sales_dedup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dedup_keys(read_sales(spark, folder))


def sales_assign_group(spark: SparkSession, folder: str) -> DataFrame:
    return ops.assign_group(read_sales(spark, folder))


def sales_validate(spark: SparkSession, folder: str) -> DataFrame:
    return ops.validate(read_sales(spark, folder))


def sales_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the table with its own headerless CSV round trip."""
    left = read_sales(spark, folder)
    path = S.scratch_dir(spark, "diff") + "/csv"
    files.write_csv(left, path)
    right, _ = files.read_csv(spark, path, tables.YEAR_SALES)
    return ops.table_diff(left, right)


def sales_group_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.group_year_totals(read_sales(spark, folder))


def sales_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, load clean rows into the keyed table, quarantine the rest; returns every row with its reason.

    The reasons are computed once and written once, partitioned into the
    loaded and quarantined parts; a database target is loaded from the
    written clean part.
    """
    reasoned = ops.clean_load_reasons(read_sales(spark, folder))
    out = S.scratch_dir(spark, "clean-load")
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    reasoned.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out)
    written = spark.read.parquet(out)
    target = jdbc.settings_from(spark, table=spark.conf.get("spark.tallyline.clean.table", "year_sales_clean"))
    if target is not None and target.url:
        clean = written.where(F.col("outcome") == "loaded").drop("outcome", "reason")
        jdbc.replace_table(spark, clean, target, keys=["product_id", "year"])
    counts = written.groupBy("outcome", "reason").count().collect()
    log.info("clean load: %s", {(r["outcome"], r["reason"]): r["count"] for r in counts})
    return written.select(*tables.YEAR_SALES.fieldNames(), "reason")


def group_year_grid(spark: SparkSession, folder: str) -> DataFrame:
    return ops.group_year_grid(read_sales(spark, folder))


def sales_total_bands(spark: SparkSession, folder: str) -> DataFrame:
    bands = spark.createDataFrame(ops.BANDS, "band string, low bigint, high bigint")
    return ops.total_bands(read_sales(spark, folder), bands)


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.subtotals(read_sales(spark, folder))


def product_year_lists(spark: SparkSession, folder: str) -> DataFrame:
    return ops.year_lists(read_sales(spark, folder))


def sales_activity_mask(spark: SparkSession, folder: str) -> DataFrame:
    return extra.activity_mask(read_sales(spark, folder))


def sales_month_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return ops.month_arrays(read_sales(spark, folder))


def sales_month_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.month_changes(read_sales(spark, folder))


def sales_quarter_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.quarter_columns(read_sales(spark, folder))


def sales_best_worst_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.best_worst_month(read_sales(spark, folder))


def sales_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.month_rows(read_sales(spark, folder))


def sales_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    return ops.numeric_features(read_sales(spark, folder))


def sales_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return ops.feature_vectors(read_sales(spark, folder))


def product_rank_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rank_in_year(read_sales(spark, folder))


def product_year_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return ops.year_neighbours(read_sales(spark, folder))


def product_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.running_totals(read_sales(spark, folder))


def product_period_sets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.period_sets(read_sales(spark, folder))


def products_sold_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sold_in_period(read_sales(spark, folder))


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.year_over_year(read_sales(spark, folder))


def sales_libsvm_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows without null months as LIBSVM (label = group, features = months) and read them back."""
    df = read_sales(spark, folder)
    complete = ~ops.any_null(tables.MONTH_COLUMNS)
    skipped = df.where(~complete).count()
    log.info("libsvm export: %d rows skipped for null months", skipped)
    rows = df.where(complete).select(
        F.col("product_group_id").alias("label"),
        F.array(*[F.col(c).cast("double") for c in tables.MONTH_COLUMNS]).alias("features"))
    path = S.scratch_dir(spark, "libsvm") + "/data"
    files.write_libsvm(rows, "label", "features", path)
    return files.read_libsvm(spark, path, num_features=12)


def sales_bucketed_table(spark: SparkSession, folder: str) -> DataFrame:
    name = f"sales_bucketed_{uuid.uuid4().hex[:10]}"
    return files.save_bucketed(read_sales(spark, folder), name, 16, ["product_id"], ["product_id", "year"])


def sales_catalog_append(spark: SparkSession, folder: str) -> DataFrame:
    """Create a managed table from years before 2000, append the rest, and aggregate it by name."""
    df = read_sales(spark, folder)
    name = f"sales_catalog_{uuid.uuid4().hex[:10]}"
    files.create_managed_table(df.where(F.col("year") < 2000), name)
    files.append_to_table(df.where(F.col("year") >= 2000), name)
    return catalog_year_summary(spark, name)


def catalog_year_summary(spark: SparkSession, table: str) -> DataFrame:
    cells = " + ".join(f"COALESCE(CAST({c} AS BIGINT), 0)" for c in tables.MONTH_COLUMNS)
    present = " OR ".join(f"{c} IS NOT NULL" for c in tables.MONTH_COLUMNS)
    return spark.sql(f"SELECT year, count(*) AS rows, CAST(sum(CASE WHEN {present} THEN {cells} END) AS BIGINT) AS total "
                     f"FROM {table} GROUP BY year")


def sales_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.revision_history(tables.load(spark, folder, "sales_arrivals"))


def sales_feed_report(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.feed_report(tables.load(spark, folder, "sales_arrivals"))


def order_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    S.use_utc(spark)
    return purchases.revenue_cube(*[tables.load(spark, folder, t) for t in ("orders", "customer", "nation", "region")])


def month_orthogonal_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Orthogonal month columns; the triangular factor is written as a table of its own."""
    rows, factor = vectors.orthogonal_months(read_sales(spark, folder))
    path = S.scratch_dir(spark, "triangular-factor")
    factor.write.parquet(path)
    log.info("triangular factor written to %s", path)
    return rows


def product_season_tree(spark: SparkSession, folder: str) -> DataFrame:
    return vectors.season_tree(read_sales(spark, folder))


def group_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's purchases per group and month, learned from the years before 2021."""
    return forecasts.group_forecast(read_sales(spark, folder), year=2021)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return extra.abc_classes(read_sales(spark, folder))


def segment_brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store lines and orders alike once, then report from the stored tables."""
    lines, orders, customers, parts = (tables.load(spark, folder, t) for t in ("lineitem", "orders", "customer", "part"))
    buckets = max(16, tables.stored_bytes(spark, folder, "lineitem") // (32 << 20))
    stored = brands.store_by_order(lines, orders, f"sales_{uuid.uuid4().hex[:10]}", buckets)
    return brands.segment_brand_sales(*stored, customers, parts)
