"""File sources and sinks: delimited text, JSON, ORC, Parquet, plain text, binary files,
LIBSVM, partitioned and bucketed layouts and catalog tables.

Every reader takes a declared schema where the format allows it, so nothing
is inferred by scanning data.
"""

from __future__ import annotations

import re

import fnmatch
import time

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
#: Whole files that a task reads, and their bytes, about; small files are read many at a time.
TASK_FILES, TASK_BYTES = 20_000, 128 << 20


# --------------------------------------------------------------------------- delimited text

def write_csv(df: DataFrame, path: str, header: bool = False, overwrite: bool = False, sep: str = ",",
              null_value: str | None = None, escape_quotes: bool = True, quote_all: bool = False) -> None:
    """Write delimited text; an existing target is an error unless ``overwrite``.

    Fields holding the separator, quotes or line breaks are quoted; leading and
    trailing white space is kept. A text that looks like ``null_value`` gets a
    backslash more, which ``read_csv`` takes away again.
    """
    if null_value is not None:
        marked = F.lit(r"^\\*" + re.escape(null_value) + "$")
        df = df.select(*(F.when(F.regexp_like(f.name, marked), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else f.name for f in df.schema))
    writer = (df.write.mode("overwrite" if overwrite else "errorifexists").option("header", header)
              .option("sep", sep).option("escapeQuotes", escape_quotes).option("quoteAll", quote_all)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False, sep: str = ",",
             multi_line: bool = False, null_value: str | None = None, empty_value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read delimited text with a declared schema; returns (rows, quarantined raw lines).

    Malformed lines are kept apart with their raw text instead of being
    dropped or half-parsed. The parsed rows are staged once as Parquet in
    the session's scratch location.
    """
    full = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    reader = (spark.read.schema(full).option("header", header).option("sep", sep)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if empty_value is not None:
        reader = reader.option("emptyValue", empty_value)
    # Parse once into a written table: the split below then never rescans the text, and a scan
    # that asks only for the corrupt-record column is not allowed on raw text anyway.
    from tallyline.session import scratch_dir
    staged = scratch_dir(spark, "csv-parsed")
    reader.csv(path).write.parquet(staged)
    raw = spark.read.parquet(staged)
    good = raw.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    if null_value is not None:
        marked = F.lit(r"^\\+" + re.escape(null_value) + "$")
        good = good.select(*(F.when(F.regexp_like(f.name, marked), F.expr(f"substr(`{f.name}`, 2)")).otherwise(F.col(f.name)).alias(f.name)
                             if isinstance(f.dataType, T.StringType) else f.name for f in good.schema))
    bad = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("raw_line"))
    return good, bad


def export_csv_timed(df: DataFrame, path: str, overwrite: bool = False) -> dict:
    """Write headerless CSV and report rows written and wall time.

    The row count is a separate count of the same plan; over Parquet or a
    database it is answered from metadata or a single COUNT, not by
    re-reading the written text.
    """
    start = time.monotonic()
    write_csv(df, path, header=False, overwrite=overwrite)
    seconds = time.monotonic() - start
    return {"rows": df.count(), "seconds": seconds, "path": path}


# --------------------------------------------------------------------------- JSON

def write_json(df: DataFrame, path: str, overwrite: bool = False) -> None:
    (df.write.mode("overwrite" if overwrite else "errorifexists")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("ignoreNullFields", True).json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


# --------------------------------------------------------------------------- columnar formats

def write_orc(df: DataFrame, path: str, bloom_columns: list[str] | None = None, dictionary: bool = True,
              overwrite: bool = False) -> None:
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if bloom_columns:
        writer = writer.option("orc.bloom.filter.columns", ",".join(bloom_columns)).option("orc.bloom.filter.fpp", 0.05)
    writer = writer.option("orc.dictionary.key.threshold", 1.0 if dictionary else 0.0).option("orc.column.encoding.direct", "")
    writer.orc(path)


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


# --------------------------------------------------------------------------- plain text and bytes

def write_lines(df: DataFrame, column: str, path: str, overwrite: bool = False) -> None:
    df.select(F.col(column).alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    df = spark.read.option("wholetext", whole_files).text(path)
    return df.withColumnRenamed("value", "line")


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """One row per file: path, modification time, length and bytes, zero-byte files included.

    Spark's binary-file source skips empty files, so those are found by a
    metadata listing of the folder and added with empty content; the bytes of
    every other file are read by the source itself. The source gives a task few
    files, however small they are; here a task reads up to about ``TASK_FILES``
    of them or ``TASK_BYTES``. With ``recursive`` folders in the folder are read
    too; millions of files are listed much faster when spread more than 32 of them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    empty, count, size = _empty_files(spark, path)
    tasks = max(4 * spark.sparkContext.defaultParallelism, count // TASK_FILES, size // TASK_BYTES)
    files = reader.load(path).coalesce(tasks)
    empty = [(p, t) for p, t in empty if not glob or fnmatch.fnmatch(p.rsplit("/", 1)[-1], glob)]
    if not empty:
        return files
    extra = spark.createDataFrame(empty, "path string, modificationTime timestamp").select(
        "path", "modificationTime", F.lit(0).cast("bigint").alias("length"), F.lit(b"").cast("binary").alias("content"))
    return files.unionByName(extra)


def _empty_files(spark: SparkSession, path: str):
    """(path, modification time) of the zero-byte files under ``path``, from the filesystem listing
    (the operating system's for local folders, Hadoop's for other filesystems); beside the number and the bytes of all files."""
    import datetime as dt
    import os
    found, count, size = [], 0, 0
    if path.startswith("file:") or "://" not in path:
        local = path.replace("file://", "").replace("file:", "")
        for root, _, names in os.walk(local):
            for name in names:
                full = os.path.join(root, name)
                status = os.stat(full)
                count, size = count + 1, size + status.st_size
                if not name.startswith((".", "_")) and status.st_size == 0:
                    found.append(("file:" + os.path.abspath(full), dt.datetime.fromtimestamp(status.st_mtime, dt.timezone.utc)))
        return found, count, size
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        length = status.getLen()
        count, size = count + 1, size + length
        if length == 0 and not status.getPath().getName().startswith((".", "_")):
            found.append((status.getPath().toString(),
                          dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)))
    return found, count, size


# --------------------------------------------------------------------------- LIBSVM

def write_libsvm(df: DataFrame, label: str, features: str, path: str, overwrite: bool = False) -> None:
    """Write (label, array of doubles) rows as LIBSVM text; zero entries are left out of the sparse form."""
    cells = F.transform(features, lambda x, i: F.when(x != 0, F.concat_ws(":", (i + 1).cast("string"), x.cast("string"))))
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_compact(cells))
    df.select(line.alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))


# --------------------------------------------------------------------------- file selection and layouts

def read_selected_files(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                        recursive: bool = True, modified_after: str | None = None,
                        ignore_corrupt: bool = True, fmt: str = "parquet") -> DataFrame:
    """Read only matching files, newer than a cut-off, skipping corrupt ones; record each row's file."""
    reader = spark.read.format(fmt).schema(schema).option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", True)
    return reader.load(path).withColumn("source_file", F.col("_metadata.file_path"))


def read_merged(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read folders written at different times with different columns as one table."""
    return spark.read.format(fmt).option("mergeSchema", True).load(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], sort_within: list[str] | None = None,
                      max_files_per_partition: int | None = None, replace_touched_only: bool = False,
                      mode: str = "overwrite") -> None:
    """Lay rows out in one folder per partition value.

    Rows are clustered by the partition columns first, so each value is
    written by a bounded number of tasks (``max_files_per_partition``), and
    sorted within files when asked. The parts of one value go to different
    tasks, so a task sorts only about one part. With ``replace_touched_only``
    an overwrite replaces only the partitions present in ``df``.
    """
    out = df
    if max_files_per_partition:
        tasks = max(max_files_per_partition, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        part = F.pmod(F.xxhash64(*df.columns), F.lit(max_files_per_partition))
        out = out.repartitionById(tasks, F.pmod(F.pmod(F.xxhash64(*partition_cols), F.lit(tasks)) + part, F.lit(tasks)).cast("int"))
    if sort_within:
        out = out.sortWithinPartitions(*partition_cols, *sort_within)
    writer = out.write.mode(mode).partitionBy(*partition_cols)
    if replace_touched_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def save_bucketed(df: DataFrame, table: str, buckets: int, bucket_cols: list[str], sort_cols: list[str],
                  overwrite: bool = False) -> DataFrame:
    """Save a managed table bucketed and sorted on the given columns and return it read back."""
    (df.write.mode("overwrite" if overwrite else "errorifexists").format("parquet")
     .bucketBy(buckets, *bucket_cols).sortBy(*sort_cols).saveAsTable(table))
    return df.sparkSession.table(table)


def create_managed_table(df: DataFrame, table: str) -> None:
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def append_to_table(df: DataFrame, table: str) -> None:
    df.write.insertInto(table)
