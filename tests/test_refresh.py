"""Invariants of the run-by-run refresh on the first runs of the smallest tables."""

import datetime as dt
from dataclasses import replace

import pandas as pd
from pyspark.sql import functions as F

from stratum.operators.quality import Check, run_checks, run_checks_by_run
from stratum.plans import models as M
from stratum.plans.layers import raw_logs, replay
from stratum.plans.pipeline import CHECK_REPORT, FACT, MART, Refresh, Run, dim_name, silver_name, snapshot_name
from stratum.schemas import ENTITIES, HOSTS
from stratum.session import scratch_path
from stratum.sources.warehouse import History, Warehouse

RUNS = 12


def _setup(spark, data_root):
    folder = f"{data_root}/sf0.001"
    runs = spark.read.parquet(f"{folder}/load_runs.parquet").orderBy("run_id").limit(RUNS).collect()
    last = runs[-1].load_ts
    raw = {k: v.where(F.col("created_at") <= F.lit(last)) for k, v in raw_logs(spark, folder).items()}
    return raw, runs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_matches_rebuild_and_rerun_writes_nothing(spark, data_root):
    raw, runs = _setup(spark, data_root)
    wh = Warehouse(spark, scratch_path(spark, "test_refresh"))
    source = [Check("source_not_null", e.raw_table, e.key) for e in ENTITIES]
    refresh = Refresh(spark, wh, raw, source_checks=source)
    for r in runs:
        refresh.run(r.run_id, r.load_ts)
    again = refresh.run(runs[-1].run_id, runs[-1].load_ts)
    assert [t for t in again.written if t != MART] == []
    for e in ENTITIES:
        assert _same(wh.read(silver_name(e)), M.silver_from_log(raw[e.name], e))
        assert _same(wh.read(dim_name(e)), M.dimension_from_log(raw[e.name], e))
        cols = [c for c in wh.read(snapshot_name(e)).columns]
        assert _same(wh.read(snapshot_name(e)).select(cols), M.snapshot_from_log(raw[e.name], e).select(cols))
    assert _same(wh.read(FACT), M.fact_from_logs(raw["bookings"], raw["listings"], raw["hosts"]))
    assert wh.read(MART).count() == wh.read(FACT).count()


def test_restart_after_stop_joins_as_of_the_catch_up_run(spark, data_root):
    raw, runs = _setup(spark, data_root)
    stops = {3: "bronze", 4: "silver", 7: "load"}
    wh = Warehouse(spark, scratch_path(spark, "test_restart"))
    refresh = Refresh(spark, wh, raw)
    for r in runs:
        refresh.run(r.run_id, r.load_ts, stops.get(r.run_id))
    got = wh.read(FACT).toPandas().set_index("booking_id")

    # Brute force: a booking's row is built by the first run at or after its latest
    # load that reaches the fact stage, joined to listing and host as of that run.
    reach = [r.load_ts for r in runs if r.run_id not in stops]
    b = raw["bookings"].toPandas()
    listings = raw["listings"].toPandas()
    hosts = raw["hosts"].toPandas()

    def latest(df, key, value, at):
        rows = df[(df[key] == value) & (df["created_at"] <= at)]
        if rows.empty:
            return None
        cols = list(df.columns)
        order = ["created_at"] + [c for c in cols if c not in (key, "created_at")]
        return rows.sort_values(order, na_position="first", kind="mergesort").iloc[-1]

    for bid, rows in b.groupby("booking_id"):
        last = latest(rows, "booking_id", bid, pd.Timestamp.max)
        c = next(t for t in reach if t >= last["created_at"])
        lst = latest(listings, "listing_id", last["listing_id"], c) if pd.notna(last["listing_id"]) else None
        hst = latest(hosts, "host_id", lst["host_id"], c) if lst is not None and pd.notna(lst["host_id"]) else None
        row = got.loc[bid]
        assert (pd.isna(row["listing_id"]) if lst is None else row["listing_id"] == lst["listing_id"]), bid
        assert (pd.isna(row["host_id"]) if hst is None else row["host_id"] == hst["host_id"]), bid


def test_source_gate_totals_equal_whole_table_counts_at_every_run(spark, data_root):
    raw, runs = _setup(spark, data_root)
    checks = [Check("source_not_null", e.raw_table, e.key, rule_id=i) for i, e in enumerate(ENTITIES)] + [
        Check("not_empty", e.raw_table, rule_id=10 + i) for i, e in enumerate(ENTITIES)
    ]
    # Made-up NULL keys so the null counts are not all zero.
    hosts = raw["hosts"].unionByName(raw["hosts"].limit(3).withColumn("host_id", F.lit(None).cast("bigint")))
    raw = dict(raw, hosts=hosts)
    refresh = Refresh(spark, Warehouse(spark, scratch_path(spark, "test_gate")), raw, source_checks=checks)
    for r in runs[:5]:
        got = {c["rule_id"]: c["failures"] for c in refresh.source_gate(r.run_id, r.load_ts)}
        for i, e in enumerate(ENTITIES):
            visible = raw[e.name].where(F.col("created_at") <= F.lit(r.load_ts))
            assert got[i] == visible.where(F.col(e.key).isNull()).count()
            assert got[10 + i] == (1 if visible.count() == 0 else 0)


def test_check_report_matches_gate_sql_over_rows_visible_at_each_run(spark, data_root):
    import duckdb

    from stratum.operators.quality import checks_from_rules
    from stratum.plans import reference_sql as R
    from stratum.plans.pipeline import CHECK_REPORT

    path = f"{data_root}/sf0.001"
    raw, runs = _setup(spark, data_root)
    rules = spark.read.parquet(f"{path}/quality_rules.parquet")
    wh = Warehouse(spark, scratch_path(spark, "test_report"))
    refresh = Refresh(spark, wh, raw, checks_from_rules(rules, "source"), checks_from_rules(rules, "model"))
    chosen = runs[:6]
    for r in chosen:
        refresh.run(r.run_id, r.load_ts)
    report = {(x.run_id, x.check_name, x.table_name, x.column_name): x.failures for x in wh.read(CHECK_REPORT).collect()}
    for r in chosen:
        con = duckdb.connect()
        for t in ("host_records", "listing_records", "booking_records"):
            con.execute(
                f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet') WHERE created_at <= TIMESTAMP '{r.load_ts}'"
            )
        for sql in (R.SOURCE_GATE, R.MODEL_GATE):
            for check, table, column, failures in con.execute(sql).fetchall():
                assert report[(r.run_id, check, table, column)] == failures, (r.run_id, check, table, column)


def test_runs_that_are_due_at_once_store_what_single_runs_store(spark, data_root):
    raw, runs = _setup(spark, data_root)
    checks = [Check("unique", FACT, "booking_id", rule_id=1), Check("not_null", "dim_hosts", "host_name", rule_id=2)]
    stored = []
    for step in (1, len(runs)):
        wh = Warehouse(spark, scratch_path(spark, "test_due"))
        refresh = Refresh(spark, wh, raw, [Check("not_empty", "host_records", rule_id=3)], checks)
        for at in range(0, len(runs), step):
            refresh.run_all([Run(r.run_id, r.load_ts) for r in runs[at : at + step]])
        stored.append(wh)
    one_by_one, at_once = stored
    names = [name(e) for e in ENTITIES for name in (silver_name, dim_name, snapshot_name)]
    for name in (*names, FACT, MART, CHECK_REPORT):
        assert _same(one_by_one.read(name), at_once.read(name)), name
        assert one_by_one.mark(name) == at_once.mark(name), name
    for name in (*names, FACT, MART):
        for version in (2, 5):
            assert _same(one_by_one.read(name, version), at_once.read(name, version)), name
    # One job wrote the marts of all runs.
    marts = [at_once.state(MART, version) for version in range(1, at_once.version(MART) + 1)]
    assert len(marts) > 5 and len({part.folder.partition("/")[0] for mart in marts for part in mart.parts}) == 1


def test_checks_of_many_runs_equal_those_of_each_run(spark):
    hours = [dt.datetime(2026, 1, 1, h) for h in range(4)]
    span = lambda first, last: (hours[first], None if last is None else hours[last])
    # Values repeat in some of the runs only, parents come late, and a row is replaced by one without a value.
    children = [(1, *span(0, 2)), (1, *span(1, None)), (1, *span(2, 3)), (2, *span(0, 1)), (None, *span(1, None)), (3, *span(2, None)), (3, *span(2, None))]
    parents = [(1, *span(1, 3)), (1, *span(3, None)), (2, *span(2, None))]
    schema = "id int, _since timestamp_ntz, _until timestamp_ntz"
    stored = {"child": children, "parent": parents, "late": [(7, *span(3, None))]}
    histories = {name: History(spark.createDataFrame(rows, schema), hours[0]) for name, rows in stored.items()}
    checks = [Check("unique", "child", "id"), Check("not_null", "child", "id"), Check("not_empty", "late")]
    checks = [replace(c, rule_id=i) for i, c in enumerate([*checks, Check("relationships", "child", "id", "parent", "id")])]
    got = run_checks_by_run(checks, {name: h.standing(hours, "runs") for name, h in histories.items()}, "runs", len(hours))
    for hour, report in zip(hours, got):
        stood = lambda rows: [(i,) for i, since, until in rows if since <= hour and (until is None or until > hour)]
        tables = {name: spark.createDataFrame(stood(rows), "id int") for name, rows in stored.items()}
        assert sorted(report) == sorted(tuple(r) for r in run_checks(checks, tables).collect())


def test_replaying_a_log_takes_no_job_per_load(spark, data_root):
    raw, _ = _setup(spark, data_root)
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("test_replay"))
    spark.sparkContext.setJobGroup("test_replay", "replay")
    try:
        history = replay(spark, {"hosts": raw["hosts"]}, "snapshots", "test_replay", [HOSTS], skip=("dimensions",)).read(snapshot_name(HOSTS))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs() < 2 * raw["hosts"].select("created_at").distinct().count()
    assert _same(history, M.snapshot_from_log(raw["hosts"], HOSTS).select(history.columns))
