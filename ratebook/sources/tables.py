"""Readers for a folder of pricing tables stored as Parquet."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``: ``<name>.parquet``."""
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Columns are selected by name, so extra stored columns are ignored; a stored
    column of an incompatible type makes the scan fail instead of being coerced.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class PricingTables:
    """Lazy handles on the tables of one data folder.

    Each table is read once per instance, so every query built from the same
    instance sees the same file listing: one consistent read of the inputs.
    """

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
