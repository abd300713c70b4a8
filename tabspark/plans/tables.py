"""Jobs over all raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.completeness import profile_columns
from tabspark.sources.tables import SCHEMAS, table_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column that the raw tables have, declared or not, and how many rows each alone makes incomplete."""
    profiles = [profile_columns(spark.read.parquet(table_path(data_dir, name))).select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)
