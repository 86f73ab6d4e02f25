"""Stored tables: merges by bucket, appends, histories, loads of files and continued sessions."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from stratum.plans.layers import raw_logs, run_load_ts
from stratum.plans.pipeline import Refresh, dim_name, silver_name, snapshot_name
from stratum.plans.reports import snapshot_as_of_range
from stratum.schemas import HOSTS
from stratum.session import scratch_path
from stratum.sources import warehouse
from stratum.sources.warehouse import Warehouse

T1, T2, T3 = (dt.datetime(2026, 2, 2, hour) for hour in (1, 2, 3))


def files(root):
    """Path, size and time of every data file below a folder."""
    found = [os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {path: (os.stat(path).st_size, os.stat(path).st_mtime_ns) for path in found}


def test_merge_writes_only_the_buckets_of_its_rows(spark):
    root = scratch_path(spark, "test_merge")
    wh = Warehouse(spark, root, buckets=16)
    start = spark.range(500).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("old").alias("v"))
    wh.merge("t", wh.placed(start, "k"), "k", T1)
    before = set(files(f"{root}/t"))
    delta = wh.placed(spark.createDataFrame([(7, None), (None, "new"), (900, "new")], "k long, v string"), "k")
    wh.merge("t", delta, "k", T2)

    again = Warehouse(spark, root, buckets=3)
    assert again.buckets == 16 and again.mark("t") == T2
    rows = {r.k: r.v for r in again.read("t").collect()}
    assert again.read("t").count() == len(rows) == 501
    assert (rows[7], rows[None], rows[900], rows[8]) == (None, "new", "new", "old")
    read = {path.removeprefix("file://") for path in again.read("t").inputFiles()}
    kept = read & before
    buckets = lambda paths: {re.search("key_bucket=([0-9]+)", path)[1] for path in paths}
    assert len(buckets(read - before)) <= 3 and len(buckets(kept)) >= 13 and not buckets(kept) & buckets(read - before)
    assert {r.v for r in again.read("t", version=1).collect()} == {"old"}


def test_a_write_that_stopped_half_way_is_not_seen(spark):
    root = scratch_path(spark, "test_stopped")
    wh = Warehouse(spark, root)
    wh.append("t", spark.range(3), T1)
    with pytest.raises(Exception, match="made up"):
        wh.append("t", spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id")), T2)
    again = Warehouse(spark, root)
    assert again.read("t").count() == 3 and again.mark("t") == T1
    again.append("t", spark.range(2), T2)
    assert again.read("t").count() == 5 and again.read("t", newer_than=T1).count() == 2
    with pytest.raises(RuntimeError, match="another session"):
        wh.append("t", spark.range(1), T3)


def test_a_run_writes_only_the_rows_that_it_delivers(spark, data_root):
    log = raw_logs(spark, f"{data_root}/sf0.001")["hosts"]
    root = scratch_path(spark, "test_delivered")
    refresh = Refresh(spark, Warehouse(spark, root), {"hosts": log}, entities=[HOSTS])
    times = refresh.raw_load_times(HOSTS)[:4]
    for i, t in enumerate(times):
        refresh.run(i, t, stop_after="dimensions")
    delivered = log.where(F.col("created_at") <= F.lit(times[-1])).select("host_id", "created_at").distinct().count()
    for name in (silver_name(HOSTS), dim_name(HOSTS)):
        assert sum(spark.read.parquet(path).count() for path in files(f"{root}/{name}")) == delivered


def test_upserts_are_read_as_one_row_per_key_and_joined_in_time(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_LAYERS", 2)
    root = scratch_path(spark, "test_upsert")
    rows = lambda t, *found: spark.createDataFrame([(k, v, t) for k, v in found], "k long, v string, created_at timestamp_ntz")
    wh = Warehouse(spark, root, buckets=3)
    wh.upsert("t", rows(T1, (1, "a"), (2, "a"), (None, "a")), "k", T1)
    wh.upsert("t", rows(T2, (2, None), (None, "b"), (3, "b")), "k", T2)
    again = Warehouse(spark, root)
    found = lambda df: {r.k: r.v for r in df.collect()}
    assert found(again.read("t")) == {1: "a", 2: None, None: "b", 3: "b"} and again.read("t").count() == 4
    assert found(again.read_newer("t", T1)) == {2: None, None: "b", 3: "b"}
    again.upsert("t", rows(T3, (1, "c")), "k", T3)
    assert len({p.folder.split("/")[0] for p in again.state("t").parts}) == 1 and again.mark("t") == T3
    assert found(again.read("t")) == {1: "c", 2: None, None: "b", 3: "b"} and again.read("t").count() == 4
    assert found(again.read_newer("t", T2)) == {1: "c"}


def test_closed_versions_are_written_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = scratch_path(spark, "test_closed")
    refresh = Refresh(spark, Warehouse(spark, root), {"hosts": raw_logs(spark, folder)["hosts"]}, entities=[HOSTS])
    times = refresh.raw_load_times(HOSTS)[:5]
    ended = set()
    for i, t in enumerate(times):
        refresh.run(i, t, stop_after="snapshots")
        now = {path for path in files(f"{root}/{snapshot_name(HOSTS)}") if "key_bucket=-1" in path}
        assert ended <= now
        ended = now
    history = refresh.wh.read(snapshot_name(HOSTS))
    versions = [spark.read.parquet(path) for path in sorted(ended)]
    assert sum(v.count() for v in versions) == history.where("valid_to < timestamp_ntz'9999-12-31'").count() > 0


def test_interval_search_skips_files_of_other_times(spark, data_root):
    found = snapshot_as_of_range(spark, f"{data_root}/sf0.01", 2, 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*period_level", plan)
    stored = os.path.dirname(os.path.dirname(os.path.dirname(found.inputFiles()[0].removeprefix("file://"))))
    end = run_load_ts(spark, f"{data_root}/sf0.01", 5)
    late = [p for p in files(stored) if (m := re.search("period_level=-1/period=([0-9]+)", p)) and int(m[1]) > end.replace(tzinfo=dt.timezone.utc).timestamp() // 3600]
    assert late and found.count() > 0


def landed(spark, *named):
    """Made-up landing files of hosts: name, arrival time and lines after the header."""
    rows = [(f"landing/hosts/{name}.csv", n, text, t) for name, t, *lines in named for n, text in enumerate(["id,name", *lines], start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line_text string, landed_at timestamp_ntz")


def test_taking_out_a_load_leaves_the_files_of_the_others(spark):
    root = scratch_path(spark, "test_take_out")
    wh = Warehouse(spark, root)
    rows = spark.createDataFrame([(1, T1), (2, T2), (3, T2), (4, T3)], "k long, created_at timestamp_ntz")
    wh.append_loads("t", rows, [T1, T2, T3])
    before = files(f"{root}/t")
    wh.take_out_load("t", T2)
    assert files(f"{root}/t") == before and wh.mark("t") == T3
    assert sorted(r.k for r in Warehouse(spark, root).read("t").collect()) == [1, 4]
    # Loads that lie in one folder can only be parted by writing the rest again.
    wh.append("mixed", rows, T3)
    wh.take_out_load("mixed", T3)
    assert sorted(r.k for r in wh.read("mixed").collect()) == [1, 2, 3]
