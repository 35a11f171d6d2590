"""Post and log queries bound to a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from tallyline import session as S
from tallyline import tables
from tallyline.operators import text as ops
from tallyline.sources import files

log = logging.getLogger(__name__)

NULL_MARKER = "\\N"


def _load(spark, folder, name):
    S.use_utc(spark)
    return tables.load(spark, folder, name)


def post_word_count(spark, folder):
    return ops.word_count(_load(spark, folder, "posts"))


def post_tfidf(spark, folder):
    return ops.tfidf(_load(spark, folder, "posts"))


def access_log_rollup(spark, folder):
    return ops.access_rollup(_load(spark, folder, "access_log"))


def log_status_report(spark, folder):
    """Typed log records; lines that do not parse are written to a quarantine folder."""
    good, bad = ops.log_records(_load(spark, folder, "access_log"))
    path = S.scratch_dir(spark, "log-quarantine")
    bad.write.parquet(path)
    log.info("log quarantine written to %s", path)
    return good


def log_time_normalize(spark, folder):
    return ops.log_times(_load(spark, folder, "access_log"))


def log_text_ingest(spark, folder):
    """Export log lines as text files in line order, then ingest them one row per line."""
    lines = _load(spark, folder, "access_log")
    path = S.scratch_dir(spark, "log-text")
    files.write_lines(lines.repartitionByRange("line_id").sortWithinPartitions("line_id"), "line", path)
    return files.read_lines(spark, path)


def post_csv_roundtrip(spark, folder):
    """Export posts as quoted CSV with a header and read them back with the declared schema."""
    posts = _load(spark, folder, "posts")
    path = S.scratch_dir(spark, "posts-csv")
    # Nulls get an explicit marker so that an empty text and a missing text stay apart.
    files.write_csv(posts, path, header=True, quote_all=True, null_value=NULL_MARKER)
    good, bad = files.read_csv(spark, path, tables.POSTS, header=True, multi_line=True, null_value=NULL_MARKER)
    quarantine = S.scratch_dir(spark, "posts-csv-quarantine")
    bad.write.parquet(quarantine)
    return good
