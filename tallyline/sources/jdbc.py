"""Database tables over JDBC: settings, partitioned reads, keyed table creation and batched appends.

Settings are resolved when a job starts, from Spark properties
(``spark.tallyline.jdbc.*``) or the environment (``TALLYLINE_JDBC_*``). The
password is never part of a representation, log line or error message.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FIELDS = ("url", "table", "user", "password", "driver")


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None

    @property
    def quoted_table(self) -> str:
        """The table's name as every statement and the writer use it, so that all mean one table."""
        return ".".join(f'"{part}"' for part in self.table.replace('"', "").split("."))

    @property
    def server(self) -> str:
        """Database kind, host and port of the url, without user, password or parameters."""
        found = re.match(r"(jdbc:\w+:)(?://)?(?:[^/@]*@)?([\w.\-]+(?::\d+)?)?", self.url)
        return "".join(part or "" for part in found.groups()) if found else "a database"

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.quoted_table}
        if self.user:
            opts["user"] = self.user
        if self.password:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts

    def __str__(self) -> str:
        return f"table {self.table} at {self.server}"


def settings_from(spark: SparkSession | None = None, table: str | None = None, default_table: str | None = None,
                  prop_prefix: str = "spark.tallyline.jdbc.", env_prefix: str = "TALLYLINE_JDBC_") -> JdbcSettings | None:
    """Resolve settings from Spark properties first, then the environment; None when no URL is set."""
    values = {}
    for name in _FIELDS:
        value = spark.conf.get(prop_prefix + name, None) if spark is not None else None
        values[name] = value or os.environ.get(env_prefix + name.upper())
    values["table"] = table or values["table"] or default_table
    if not values["url"]:
        return None
    if not values["table"]:
        raise ValueError("a JDBC source needs a table name")
    return JdbcSettings(**values)


def ddl_columns(schema: T.StructType) -> str:
    """Column list for Spark's ``customSchema`` option, so reads keep the declared types."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_table(spark: SparkSession, settings: JdbcSettings, schema: T.StructType | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table, optionally split into ``num_partitions`` strides of ``partition_column``.

    The bounds only set the stride: the first range also takes everything
    below (and nulls) and the last everything above, so no row is filtered.
    """
    reader = spark.read.format("jdbc").options(**settings.options()).option("fetchsize", fetch_size)
    if schema is not None:
        reader = reader.option("customSchema", ddl_columns(schema))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    df = reader.load()
    if schema is not None:
        by_lower = {c.lower(): c for c in df.columns}
        df = df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def create_table_ddl(schema: T.StructType, table: str, keys: list[str]) -> str:
    """CREATE TABLE text with NOT NULL columns and a primary key, identifiers quoted."""
    types = {T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.DoubleType: "DOUBLE", T.StringType: "VARCHAR(4000)",
             T.TimestampType: "TIMESTAMP", T.DateType: "DATE", T.BooleanType: "BOOLEAN"}
    cols = [f'"{f.name}" {types[type(f.dataType)]} NOT NULL' for f in schema.fields]
    key = ", ".join(f'"{k}"' for k in keys)
    return f'CREATE TABLE {table} ({", ".join(cols)}, PRIMARY KEY ({key}))'


def _connect(spark: SparkSession, settings: JdbcSettings):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    if settings.user:
        props.setProperty("user", settings.user)
    if settings.password:
        props.setProperty("password", settings.password)
    if settings.driver:
        jvm.java.lang.Class.forName(settings.driver)
    return jvm.java.sql.DriverManager.getConnection(settings.url, props)


def table_exists(spark: SparkSession, settings: JdbcSettings) -> bool:
    """Whether the database lists the table under its exact name."""
    conn = _connect(spark, settings)
    try:
        *schema, name = settings.table.replace('"', "").split(".")
        return conn.getMetaData().getTables(None, schema[-1] if schema else None, name, None).next()
    finally:
        conn.close()


def execute_statement(spark: SparkSession, settings: JdbcSettings, statement: str) -> None:
    """Run one DDL statement from the driver JVM (schema changes only; data goes through the writer)."""
    conn = _connect(spark, settings)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def append_rows(df: DataFrame, settings: JdbcSettings, batch_size: int = 500, max_connections: int | None = None) -> None:
    """Append rows in batches; each task commits its own partition."""
    out = df.coalesce(max_connections) if max_connections else df
    (out.write.format("jdbc").options(**settings.options()).option("batchsize", batch_size)
     .mode("append").save())


def replace_table(spark: SparkSession, df: DataFrame, settings: JdbcSettings, keys: list[str],
                  batch_size: int = 500) -> None:
    """Drop the target if present, recreate it with its key, then append (a repeatable load)."""
    if table_exists(spark, settings):
        execute_statement(spark, settings, f"DROP TABLE {settings.quoted_table}")
    execute_statement(spark, settings, create_table_ddl(df.schema, settings.quoted_table, keys))
    append_rows(df, settings, batch_size)
