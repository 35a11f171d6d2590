"""Headerless CSV sink to a folder or an object-store bucket.

The location is either a plain folder URI or an endpoint, bucket and object
name with a key pair, resolved from Spark properties (``spark.tallyline.sink.*``)
or the environment (``TALLYLINE_SINK_*``). Keys are handed to the Hadoop
configuration and never printed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.files import export_csv_timed


@dataclass(frozen=True)
class SinkSettings:
    folder: str | None = None
    endpoint: str | None = None
    bucket: str | None = None
    object_name: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def uri(self) -> str:
        if self.folder:
            return self.folder
        if not (self.bucket and self.object_name):
            raise ValueError("a sink needs a folder, or a bucket and an object name")
        return f"s3a://{self.bucket}/{self.object_name}"

    def __str__(self) -> str:
        return f"SinkSettings(uri={self.uri()!r}, endpoint={self.endpoint!r}, keys=***)"


def sink_settings_from(spark: SparkSession | None = None, folder: str | None = None,
                       prop_prefix: str = "spark.tallyline.sink.", env_prefix: str = "TALLYLINE_SINK_") -> SinkSettings:
    names = ("folder", "endpoint", "bucket", "object_name", "access_key", "secret_key")
    values = {}
    for name in names:
        value = spark.conf.get(prop_prefix + name, None) if spark is not None else None
        values[name] = value or os.environ.get(env_prefix + name.upper())
    if folder:
        values["folder"] = folder
    return SinkSettings(**values)


def configure(spark: SparkSession, settings: SinkSettings) -> None:
    """Hand the endpoint and keys to the filesystem layer of this session."""
    if settings.folder or not settings.endpoint:
        return
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.endpoint", settings.endpoint)
    if settings.access_key:
        conf.set("fs.s3a.access.key", settings.access_key)
    if settings.secret_key:
        conf.set("fs.s3a.secret.key", settings.secret_key)
    conf.set("fs.s3a.path.style.access", "true")


def write_headerless_csv(spark: SparkSession, df: DataFrame, settings: SinkSettings, overwrite: bool = False) -> dict:
    """Write rows as comma-separated text without a header, nulls as empty fields."""
    configure(spark, settings)
    try:
        return export_csv_timed(df, settings.uri(), overwrite=overwrite)
    except Exception as exc:  # keep any key the message might echo out of the raised error
        message = str(exc)
        for secret in (settings.access_key, settings.secret_key):
            if secret:
                message = message.replace(secret, "***")
        raise RuntimeError(f"CSV export to {settings.uri()} failed: {message[:2000]}") from None
