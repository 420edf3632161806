"""Warehouse tables stored as Parquet, one folder (or file) per table under a root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).loans``.

    A table is opened once per instance (its files listed and its schema read);
    every use still plans its own scan, so Catalyst prunes columns and pushes
    filters separately for each.  No data is cached or collected.  Business times
    are UTC, so opening tables pins the session time zone to UTC.
    """

    def __init__(self, spark: SparkSession, root: str):
        from ledgerline.session import pin_utc

        pin_utc(spark)
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]
