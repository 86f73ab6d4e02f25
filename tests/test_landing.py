"""CSV parsing, file selection and loads from landing lines."""

import datetime as dt
import re

import pytest
from csv_by_hand import read_value, split_line
from pyspark.sql import functions as F
from stratum.schemas import HOSTS
from stratum.sources import landing as LD
from stratum.sources.warehouse import Warehouse
from stratum.session import scratch_path

KIND = {"LongType()": "bigint", "StringType()": "string", "BooleanType()": "boolean", "DateType()": "date", "TimestampNTZType()": "timestamp"}


def kinds(entity):
    return [KIND[repr(f.dataType)] for f in entity.schema.fields if f.name != "created_at"]


def test_numbers_round_half_away_from_zero_and_bad_values_fail(spark):
    rows = [("f", 2, "h1,Ann,2020-01-01,yes,1.5"), ("f", 3, "h2,Bo,2020-01-02,N,2.5"), ("f", 4, "3,Cy,2020-01-03,TRUE,-2.5,extra,more")]
    lines = spark.createDataFrame([("landing/hosts/hosts_x.csv", 1, "header", dt.datetime(2026, 1, 1))] + [("landing/hosts/hosts_x.csv", n, t, dt.datetime(2026, 1, 1)) for _, n, t in rows], "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz")
    bound = LD.bind(LD.data_lines(lines), HOSTS)
    bad = {(r.line_no, r.column_name): r.raw_value for r in LD.bad_fields(bound, HOSTS).collect()}
    assert bad == {(2, "host_id"): "h1", (3, "host_id"): "h2"}
    good = LD.typed_rows(bound.where(F.col("line_no") == 4), HOSTS, dt.datetime(2026, 3, 1)).collect()[0]
    assert (good.host_id, good.is_superhost, good.response_rate) == (3, True, -3)
    short = spark.createDataFrame([("landing/hosts/hosts_y.csv", 2, "7,Dee", dt.datetime(2026, 1, 1))], lines.schema)
    row = LD.typed_rows(LD.bind(LD.data_lines(short), HOSTS), HOSTS, dt.datetime(2026, 3, 1)).collect()[0]
    assert (row.host_id, row.host_name, row.host_since, row.response_rate) == (7, "Dee", None, None)


def test_load_is_all_or_nothing(spark):
    # Made-up landing lines: one good row and one with a bad number.
    lines = spark.createDataFrame(
        [
            ("landing/hosts/hosts_1.csv", 1, "h", dt.datetime(2026, 1, 1)),
            ("landing/hosts/hosts_1.csv", 2, "1,Ann,2020-01-01,true,90,x", dt.datetime(2026, 1, 1)),
            ("landing/hosts/hosts_2.csv", 1, "h", dt.datetime(2026, 1, 1)),
            ("landing/hosts/hosts_2.csv", 2, "12x,Bo,2020-01-01,true,90,x", dt.datetime(2026, 1, 1)),
        ],
        "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz",
    )
    wh = Warehouse(spark, scratch_path(spark, "test_all_or_nothing"))
    wh.create_empty("host_records", spark.createDataFrame([], HOSTS.schema))
    rows = LD.batch_rows(lines, HOSTS, dt.datetime(2026, 3, 1))
    with pytest.raises(LD.LoadFailed, match="hosts_2.csv line 2"):
        LD.write_load(rows, lambda df: wh.append("host_records", df))
    assert wh.read("host_records").count() == 0


def _expected_batch_rows(lines_rows, entity, pattern):
    out, bad = [], False
    for r in lines_rows:
        if r.line_no == 1 or not re.fullmatch(pattern, r.file_path):
            continue
        fields = split_line(r.line_text)
        values = []
        for i, kind in enumerate(kinds(entity)):
            ok, v = read_value(fields[i] if i < len(fields) else None, kind)
            bad |= not ok
            values.append(v)
        out.append(tuple(values))
    return out, bad
