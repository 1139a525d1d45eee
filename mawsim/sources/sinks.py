"""Writers for layers, logs and versioned tables on Parquet.

Plain Parquet has no MERGE and a folder cannot be overwritten while it is
being read.  ``VersionedTable`` therefore writes every new state of a table
into its own version folder and commits it last, by appending one row to a
small commit log; readers always see the newest committed version.  One
writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                              T.StructField("committed_at", T.TimestampType())])


class VersionedTable:
    """A table replaced as a whole by committing a new version folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def version(self) -> int:
        log = read_or_empty(self.spark, self._commits, COMMIT_SCHEMA)
        row = log.agg(F.max("version").alias("v")).first()
        return int(row["v"]) if row and row["v"] is not None else 0

    def _data(self, version: int) -> str:
        return f"{self.root}/data/version={version:08d}"

    def current(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(v))

    def commit(self, df: DataFrame, now: dt.datetime | None = None) -> int:
        """Write ``df`` as the next version, then record the commit; returns the version."""
        v = self.version() + 1
        overwrite(df.select(*[f.name for f in self.schema.fields]), self._data(v))
        now = now or dt.datetime.now(dt.timezone.utc)
        append(self.spark.createDataFrame([(v, now)], COMMIT_SCHEMA), self._commits)
        return v


def materialize(df: DataFrame, root: str, layer: str, name: str, kind: str = "table") -> DataFrame:
    """Publish ``df`` in a layer: as a temporary view (``kind='view'``) or by replacing a Parquet table.

    Returns what readers of the layer see: the view itself or the written table.
    """
    qualified = f"{layer}_{name}"
    if kind == "view":
        df.createOrReplaceTempView(qualified)
        return df
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    path = f"{root.rstrip('/')}/{layer}/{name}"
    overwrite(df, path)
    return df.sparkSession.read.parquet(path)


def insert_if_absent(target: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` (one per key) whose keys are not in ``target``: appending them is replay-safe."""
    return new.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
