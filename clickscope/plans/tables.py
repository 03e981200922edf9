"""Loading the shop's tables from a data folder.

A data folder holds one Parquet table per name: ``shop_events.parquet``,
``item_properties.parquet`` and ``category_tree.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.sources import read_category_tree, read_events, read_item_properties


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, _path(base_dir, "shop_events"))


def load_item_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_item_properties(spark, _path(base_dir, "item_properties"))


def load_category_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_category_tree(spark, _path(base_dir, "category_tree"))
