"""Reading the stored tables of a warehouse folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark import schemas

DECLARED: dict[str, T.StructType] = {
    "status_changes": schemas.STATUS_CHANGES,
    "legacy_status_changes": schemas.LEGACY_STATUS_CHANGES,
    "trips": schemas.TRIPS,
    "vehicles": schemas.VEHICLES,
    "feed_pages": schemas.FEED_PAGES,
    "availability_history": schemas.AVAILABILITY_COUNTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types; missing ones null."""
    cols = []
    have = set(df.columns)
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table by name; known tables are conformed to their declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = DECLARED.get(name)
    return conform(df, schema) if schema is not None else df
