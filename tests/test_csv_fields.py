"""CSV lines with quoting that delivered files seldom have; all of them are made up for the test."""

import pytest
from pyspark.sql import functions as F
from stratum.plans.models import clustered_by
from stratum.session import scratch_path

LONG = "x," * 50_000
LINES = [
    (f'1,"{LONG}",2', ["1", LONG, "2"]),
    ('"' + '""' * 20_000 + '"', ['"' * 20_000]),
    ('x "p, q" y,z', ['x "p, q" y', "z"]),
    ('a,"b,c', ["a", '"b,c']),
    ('a,"b\rc",d', ["a", "b\rc", "d"]),
    ("a,b\r\r", ["a", "b\r"]),
    ("a,b\r", ["a", "b"]),
    ('"He said ""hi, you""", NA ,"NA",, na', ['He said "hi, you"', None, "NA", None, "na"]),
    ("", [None]),
]


def test_a_date_with_most_rows_is_spread_over_files(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("day"), F.col("id").alias("key"))
    path = scratch_path(spark, "test-layout")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered_by(rows, "day", "key").write.parquet(path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(path).where("day = 7").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 4
