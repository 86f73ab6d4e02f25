"""Reading stored Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.schemas import Entity


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """A raw delivery log in the entity's fixed column order and types."""
    df = read_table(spark, folder, entity.raw_table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.schema.fields])
