"""Declared schemas of the shop's tables and a loader for a folder of Parquet tables.

Reading with a declared schema skips footer inference and fixes the column
types that every job relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONTH_COLUMNS = [f"amount_month_{m}" for m in range(1, 13)]
SALES_KEYS = ["product_id", "product_group_id", "year"]

YEAR_SALES = T.StructType(
    [T.StructField("product_id", T.LongType()),
     T.StructField("product_group_id", T.IntegerType()),
     T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in MONTH_COLUMNS]
)

PAGE_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("variant", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("profile", T.StringType()),
])

FOLLOWS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

BASKETS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("bought_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

SCHEMAS = {
    "year_sales": YEAR_SALES,
    "page_views": PAGE_VIEWS,
    "members": MEMBERS,
    "follows": FOLLOWS,
    "ratings": RATINGS,
    "baskets": BASKETS,
    "posts": POSTS,
    "access_log": ACCESS_LOG,
    "lexicon": LEXICON,
    "embeddings": EMBEDDINGS,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stored_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Size of a table's files, to divide larger tables into more parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
