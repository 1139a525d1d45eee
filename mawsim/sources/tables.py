"""Typed scans of the source tables in a folder of Parquet exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mawsim.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Path of one exported table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference)."""
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


class Sources:
    """Lazily read source tables of one folder, each scanned at most once per plan."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def read_query(spark: SparkSession, sql: str, params: dict | None = None,
               views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run parameterised SQL (named ``:markers``) over the given frames registered as temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})
