"""The hourly refresh: gates, layered models, snapshots and the mart, run by run.

Each run sees the raw rows loaded up to its load time and moves every layer
forward with high-water-mark filters and keyed merges, so a run that stopped
part-way is caught up by the next one from the tables as they were left.
The marks lie with the tables: a run in another session goes on where the
last one ended.  Stages whose input has nothing newer than their target are
skipped (a no-op rerun writes nothing).

Runs that are due at once go through the stages together: one job writes what
all of them add to a table, as a merge for each run, and the mart and the checks
of each run are made from the tables as they were after it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.expressions import open_end, ts_literal
from stratum.operators.history import ended, opened
from stratum.operators.incremental import latest_per_key
from stratum.operators.quality import NULL_CHECKS, Check, run_checks, run_checks_by_run
from stratum.plans import models as M
from stratum.schemas import BOOKINGS, ENTITIES, HOSTS, LISTINGS, Entity
from stratum.sources.warehouse import BUCKET, MOST_LAYERS, SETTLED, TASK_BYTES, Warehouse, size_of

STAGES = ("load", "source_gate", "bronze", "silver", "dimensions", "fact", "mart", "snapshots", "model_gate")


@dataclass(frozen=True)
class Run:
    """A run that is due: its id, its load time and, if it is to stop early, its last stage."""

    run_id: int
    load_ts: dt.datetime
    stop_after: str | None = None


@dataclass
class RunResult:
    """What one run did: stages completed, tables written and its check reports."""

    load_ts: dt.datetime
    stages: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    source_report: list = field(default_factory=list)
    model_report: list = field(default_factory=list)
    source_passed: bool = True


def bronze_name(e: Entity) -> str:
    return f"bronze_{e.name}"


def silver_name(e: Entity) -> str:
    return f"silver_{e.name}"


def dim_name(e: Entity) -> str:
    return f"dim_{e.name}"


def snapshot_name(e: Entity) -> str:
    return f"{e.name}_snapshot"


FACT = "fact"
MART = "obt"
CHECK_REPORT = "check_report"
# The tables that the mart and the model checks read, and the column that says after which runs a row of theirs stood.
MODEL_TABLES, RUNS = (FACT, "dim_listings", "dim_hosts", "dim_bookings"), "_runs"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("gate", T.StringType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def _newer(source: DataFrame, mark, column: str = "created_at") -> DataFrame:
    return source if mark is None else source.where(F.col(column) > ts_literal(mark))


class Refresh:
    """Runs of the layered refresh against one warehouse.

    ``raw`` maps entity names to the raw delivery logs (the load stage's
    output); a run at ``load_ts`` only sees rows with ``created_at <= load_ts``.
    ``source_checks`` / ``model_checks`` are the gates' suites.

    A run reduces what an entity delivered to one row per key once and adds it
    to the silver table, where all later stages find the rows that they lack
    without reading the others.  What a run writes to the merged tables goes by
    what was delivered, not by their size.  Independent
    tables are written by concurrent Spark jobs, and become visible in the
    order of the stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        raw: Mapping[str, DataFrame],
        source_checks: Iterable[Check] = (),
        model_checks: Iterable[Check] = (),
        entities: Iterable[Entity] = ENTITIES,
        parallelism: int = 8,
        skip: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.wh = warehouse
        self.raw = dict(raw)
        self.source_checks = list(source_checks)
        self.model_checks = list(model_checks)
        self.entities = [e for e in entities if e.name in self.raw]
        self.parallelism = parallelism
        self.skip = skip
        self._arrivals: dict[str, dict[dt.datetime, dict[str, int]]] = {}
        self._built: dict[str, tuple] = {}
        self._model_report: list[tuple] = []
        self._report: list[tuple] = []

    def reopened(self) -> Refresh:
        """A refresh of the same warehouse that knows nothing but its stored tables, as after a stop."""
        warehouse = Warehouse(self.spark, self.wh.root)
        return Refresh(self.spark, warehouse, self.raw, self.source_checks, self.model_checks, self.entities, self.parallelism, self.skip)

    # ------------------------------------------------------------ the raw logs
    def _count(self, e: Entity, rows: DataFrame) -> dict[dt.datetime, dict[str, int]]:
        """Rows, and NULLs in each column that a source check looks at, by load time."""
        columns = sorted({c.column_name for c in self.source_checks if c.table_name == e.raw_table and c.column_name})
        nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]
        counted = rows.where(F.col("created_at").isNotNull()).groupBy("created_at").agg(F.count(F.lit(1)).alias("rows"), *nulls)
        return {r["created_at"]: r.asDict() for r in counted.collect()}

    def arrivals(self, e: Entity) -> dict[dt.datetime, dict[str, int]]:
        """What each load delivered to a raw log: one entry per run that loaded rows, counted in one scan."""
        if e.name not in self._arrivals:
            self._arrivals[e.name] = self._count(e, self.raw[e.name])
        return self._arrivals[e.name]

    def raw_load_times(self, e: Entity) -> list:
        """Distinct load times in a raw log, in order."""
        return sorted(self.arrivals(e))

    def add_raw(self, e: Entity, log: DataFrame, load_ts: dt.datetime) -> None:
        """Take note that a load has appended rows stamped ``load_ts`` to an entity's raw ``log``."""
        self.arrivals(e)
        self.raw[e.name] = log
        self._arrivals[e.name].update(self._count(e, log.where(F.col("created_at") == ts_literal(load_ts))))

    def visible_raw(self, e: Entity, load_ts: dt.datetime) -> DataFrame:
        return self.raw[e.name].where(F.col("created_at") <= ts_literal(load_ts))

    # ------------------------------------------------------------ running stages
    def _steps(self, steps, res: "RunResult") -> None:
        """Run independent steps concurrently; record the tables they wrote."""
        outcomes = self._each(lambda step: step[1](), steps)
        res.written.extend(name for (name, _), wrote in zip(steps, outcomes) if wrote)

    def _each(self, fn, items):
        if self.parallelism <= 1 or len(items) <= 1:
            return [fn(i) for i in items]
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            return list(pool.map(fn, items))

    def _record(self, run_id: int, gate: str, rows: Iterable[tuple]) -> list:
        """Keep a gate's results (a handful of rows) for the run's check report and return them."""
        stored = [(run_id, gate, *row) for row in rows]
        self._report.extend(stored)
        return [dict(zip(REPORT_SCHEMA.fieldNames(), t)) for t in stored]

    # ------------------------------------------------------------ stages
    def source_gate(self, run_id: int, load_ts: dt.datetime) -> list:
        """Source checks over the raw rows loaded up to ``load_ts``.

        NULL-key and emptiness checks are sums over the loads, which were
        counted in one scan.  Other check types are evaluated over the whole
        visible tables.
        """
        if not self._counts_suffice():
            tables = {e.raw_table: self.visible_raw(e, load_ts) for e in ENTITIES}
            return self._record(run_id, "source", run_checks(self.source_checks, tables).collect())
        return self._record(run_id, "source", self._source_failures(load_ts))

    def _counts_suffice(self) -> bool:
        """Whether the source checks can be answered from what was counted for each load."""
        return all(c.check_type in (*NULL_CHECKS, "not_empty") for c in self.source_checks)

    def _source_failures(self, load_ts: dt.datetime) -> list[tuple]:
        """The results of such source checks at ``load_ts``."""
        logs = {e.raw_table: [n for t, n in self.arrivals(e).items() if t <= load_ts] for e in ENTITIES}
        rows = []
        for c in self.source_checks:
            if c.check_type == "not_empty":
                failures = 0 if any(n["rows"] for n in logs[c.table_name]) else 1
            else:
                failures = sum(n[f"null_{c.column_name}"] for n in logs[c.table_name])
            rows.append((c.rule_id, c.check_type, c.table_name, c.column_name, failures))
        return rows

    def skipped_model_gate(self, run_id: int) -> list:
        """Model checks of a run whose models were skipped: failures unknown (NULL)."""
        return self._record(run_id, "model", [(c.rule_id, c.check_type, c.table_name, c.column_name, None) for c in self.model_checks])

    def bronze(self, e: Entity, load_ts: dt.datetime) -> bool:
        """Append raw rows newer than bronze's mark; False when there are none."""
        name = bronze_name(e)
        mark = self.wh.mark(name)
        pending = [t for t in self.raw_load_times(e) if t <= load_ts and (mark is None or t > mark)]
        if pending:
            self.wh.append_loads(name, _newer(self.visible_raw(e, load_ts), mark), pending)
        return bool(pending)

    def changes(self, e: Entity, since: dt.datetime | None) -> DataFrame:
        """The silver rows newer than ``since``."""
        return self.wh.read_newer(silver_name(e), since)

    def _behind(self, name: str, source: str) -> bool:
        """Whether ``source`` has rows that the table ``name`` lacks."""
        newest, mark = self.wh.mark(source), self.wh.mark(name)
        return newest is not None and (mark is None or newest > mark)

    def silver(self, e: Entity) -> bool:
        """Merge the latest bronze row per key of each load newer than silver's mark."""
        name = silver_name(e)
        if not self._behind(name, bronze_name(e)):
            return False
        since = self.wh.mark(name)
        loads, new = self.wh.loads_since(bronze_name(e), since), self.wh.read_newer(bronze_name(e), since)
        latest = latest_per_key(new, e.key if len(loads) == 1 else [e.key, "created_at"])
        self.wh.upsert_loads(name, M.SILVER[e.name](latest), e.key, loads)
        return True

    def dimension(self, e: Entity) -> bool:
        """Merge the silver rows of each load newer than the dimension's mark."""
        name = dim_name(e)
        if not self._behind(name, silver_name(e)):
            return False
        since = self.wh.mark(name)
        rows = M.DIMENSION[e.name](self.wh.read_loads(silver_name(e), since))
        self.wh.upsert_loads(name, rows, e.key, self.wh.loads_since(silver_name(e), since), M.DIMENSION_TIME[e.name])
        return True

    def fact(self, together: bool = False) -> bool:
        """Join only bookings newer than the fact's mark to the listings and hosts as they stand.

        For several runs ``together``, each load's bookings are joined to what stood after that load.
        """
        if not self._behind(FACT, silver_name(BOOKINGS)):
            return False
        since = self.wh.mark(FACT)
        read = (lambda e: self.wh.read_loads(silver_name(e), None) if self.wh.exists(silver_name(e)) else None) if together else lambda e: self.wh.read(silver_name(e))
        listings, hosts = read(LISTINGS), read(HOSTS)
        if listings is None:
            listings = self.spark.createDataFrame([], M.silver_listings(self.raw["listings"]).schema)
        if hosts is None:
            hosts = self.spark.createDataFrame([], M.silver_hosts(self.raw["hosts"]).schema)
        if together:
            rows = M.joined_as_of(self.wh.read_loads(silver_name(BOOKINGS), since), listings, hosts).select(*M.FACT_COLUMNS)
            self.wh.upsert_loads(FACT, rows, "booking_id", self.wh.loads_since(silver_name(BOOKINGS), since))
        else:
            rows = M.fact_from_current(self.changes(BOOKINGS, since), listings, hosts)
            self.wh.upsert(FACT, rows, "booking_id", self.wh.mark(silver_name(BOOKINGS)))
        return True

    def _sources(self, *names: str) -> tuple:
        return tuple(self.wh.version(name) for name in names)

    def mart(self) -> bool:
        """Rebuild the whole mart from the fact and the dimensions, laid out by booking date."""
        dims = [dim_name(e) for e in (BOOKINGS, LISTINGS, HOSTS)]
        sources = self._sources(FACT, *dims)
        if None in sources or sources == self._built.get(MART):
            return False
        self._write_mart([self.wh.read(name) for name in (FACT, *dims)], self.wh.mark(FACT))()
        self._built[MART] = sources
        return True

    def _write_mart(self, tables: Sequence[DataFrame], mark: dt.datetime) -> Callable[[], None]:
        """Write the mart of a fact and its dimensions; the returned function makes it visible."""
        rows = M.obt(*tables)
        # Rows that one task can write need no dealing by date, only sorting.
        one = size_of(*tables) < TASK_BYTES
        rows = rows.coalesce(1).sortWithinPartitions("booking_date") if one else M.clustered_by(rows, "booking_date", "booking_id")
        return self.wh.prepare(MART, rows, mark)

    def snapshot(self, e: Entity) -> Callable[[], None] | None:
        """Write a version for each silver row newer than the history's mark; the returned function makes them visible.

        Open versions lie in buckets.  Those that end are written once more, among the closed ones, and never again.
        """
        name = snapshot_name(e)
        if not self._behind(name, silver_name(e)):
            return None
        since = self.wh.mark(name)
        rows = opened(self.wh.read_loads(silver_name(e), since), e.key)
        return self.wh.upsert_loads(name, rows, e.key, self.wh.loads_since(silver_name(e), since), settle=ended, commit=False)

    def model_tables(self) -> dict[str, DataFrame]:
        return {name: self.wh.read(name) for name in MODEL_TABLES}

    def model_gate(self, run_id: int) -> list:
        """Checks of the fact and the dimensions; a run that changed neither repeats the results of the last one."""
        tables = self.model_tables()
        if any(v is None for v in tables.values()):
            return self.skipped_model_gate(run_id)
        sources = self._sources(*tables)
        if sources != self._built.get(CHECK_REPORT):
            self._model_report = run_checks(self.model_checks, tables).collect()
            self._built[CHECK_REPORT] = sources
        return self._record(run_id, "model", self._model_report)

    # ------------------------------------------------------------ one run
    def run(self, run_id: int, load_ts: dt.datetime, stop_after: str | None = None) -> RunResult:
        """One run, whose check report is stored once it has ended; see :meth:`run_stages`."""
        res = self.run_stages(run_id, load_ts, stop_after)
        self._store_report(load_ts)
        return res

    def _store_report(self, load_ts: dt.datetime) -> None:
        """Store the gates' results since the last time."""
        if self._report:
            rows = pa.Table.from_pylist([dict(zip(REPORT_SCHEMA.names, row)) for row in self._report])
            report = self.spark.createDataFrame(rows, REPORT_SCHEMA)
            self.wh.append(CHECK_REPORT, report, load_ts)
            self._report = []

    # ------------------------------------------------------------ runs that are due at once
    def run_all(self, runs: Sequence[Run]) -> None:
        """Runs in order, those side by side that can go together."""
        while runs:
            together = self._together(runs)
            if len(together) > 1:
                self.run_together(together)
            else:
                self.run(runs[0].run_id, runs[0].load_ts, runs[0].stop_after)
            runs = runs[max(len(together), 1) :]

    def _level(self, stages: Sequence[str]) -> bool:
        """Whether all tables of some stages hold the same loads, as after a run that got through."""
        mark = self.wh.mark
        later = [name for stage, name in (("dimensions", dim_name), ("snapshots", snapshot_name)) if stage in stages]
        tables = [(bronze_name(e), name(e)) for e in self.entities for name in (silver_name, *later) if "silver" in stages]
        if "fact" in stages:
            tables.append((silver_name(BOOKINGS), FACT))
        return all(mark(a) == mark(b) for a, b in tables)

    def _stages(self, stop_after: str | None) -> list[str]:
        """The stages of a run that have something to do."""
        last = STAGES.index(stop_after or STAGES[-1])
        left_out = {*self.skip, *(() if len(self.entities) == len(ENTITIES) else ("fact", "mart", "model_gate"))}
        return [s for s in STAGES[: last + 1] if s not in left_out]

    def _together(self, runs: Sequence[Run]) -> list[Run]:
        """The first runs that can go together.

        They end at the same stage, pass the source gate, and each takes one load at most: bookings are joined to
        what stood after their run, which is then what stood after their load.
        """
        stop_after = runs[0].stop_after
        if not self._counts_suffice() or not self._level(self._stages(stop_after)):
            return []
        if stop_after in ("load", "source_gate"):
            return []
        seen = {e: self.wh.mark(bronze_name(e)) for e in self.entities}
        waiting = sorted({t for e, mark in seen.items() for t in self.raw_load_times(e) if mark is None or t > mark})
        found: list[Run] = []
        loads = 0
        for run in runs:
            new = [t for t in waiting if t <= run.load_ts]
            passed = not self.source_checks or all(failures == 0 for *_, failures in self._source_failures(run.load_ts))
            if run.stop_after != stop_after or not passed or len(new) > 1 or not found and not new or loads + len(new) > MOST_LAYERS:
                break
            found.append(run)
            loads, waiting = loads + len(new), waiting[len(new) :]
        return found

    def run_together(self, runs: Sequence[Run]) -> None:
        """Runs chosen by :meth:`_together`: every table gets a merge for each run, and each run its mart and checks."""
        stages, until = self._stages(runs[0].stop_after), runs[-1].load_ts
        self._each(lambda e: self.bronze(e, until), self.entities)
        if "silver" in stages:
            self._each(self.silver, self.entities)
        steps: list[Callable] = []
        if "dimensions" in stages:
            steps += [lambda e=e: self.dimension(e) for e in self.entities]
        if "fact" in stages:
            steps.append(lambda: self.fact(together=True))
        if "snapshots" in stages:
            steps += [lambda e=e: self.snapshot(e) for e in self.entities]
        histories = [publish for publish in self._each(lambda step: step(), steps) if callable(publish)]
        if "mart" in stages:
            histories_of = dict(zip(MODEL_TABLES, self._each(self.wh.history, MODEL_TABLES)))
            known = [run for run in self._with_loads(runs) if all(h and h.first <= run.load_ts for h in histories_of.values())]
            times = [run.load_ts for run in known]
            states = {name: h.standing(times, RUNS) for name, h in histories_of.items()} if known else {}
            self._marts(times, states)
        for publish in histories:
            publish()
        self._gates(runs, known if "model_gate" in stages and self.model_checks else None, states if "mart" in stages else {})
        names = [name(e) for e in self.entities for name in (silver_name, dim_name, snapshot_name)]
        self._each(self.wh.join_layers, [*names, FACT])
        if "mart" in stages and self.wh.exists(MART):
            self._built[MART] = self._sources(FACT, *[dim_name(e) for e in (BOOKINGS, LISTINGS, HOSTS)])
        self._store_report(until)

    def _with_loads(self, runs: Sequence[Run]) -> list[Run]:
        """The runs that found something to load."""
        times = sorted({t for e in self.entities for t in self.raw_load_times(e)})
        newest = [bisect_right(times, run.load_ts) for run in runs]
        return [run for i, run in enumerate(runs) if i == 0 or newest[i] > newest[i - 1]]

    def _marts(self, times: Sequence[dt.datetime], states: Mapping[str, DataFrame]) -> None:
        """Rebuild the whole mart for each run that loaded something, from the tables as they were after it."""
        if times:
            tables = [states[name] for name in (FACT, *[dim_name(e) for e in (BOOKINGS, LISTINGS, HOSTS)])]
            # A task writes its rows once for each run, so few rows are much work.
            tasks = max(self.spark.sparkContext.defaultParallelism, -(-size_of(*tables) * len(times) // TASK_BYTES))
            rows = M.clustered_by(M.obt(*tables, runs=RUNS), "booking_date", "booking_id", tasks)
            self.wh.overwrite_for_loads(MART, rows, RUNS, times, "booking_date")

    def _gates(self, runs: Sequence[Run], known: Sequence[Run] | None, states: Mapping[str, DataFrame]) -> None:
        """The results of both gates for each run; a run that loaded nothing repeats those of the models.

        ``known`` are the runs that loaded something and left all models; without it there is no model gate.
        """
        reports = dict(zip(known, run_checks_by_run(self.model_checks, states, RUNS, len(known)))) if known else {}
        report = None
        for run in runs:
            if self.source_checks:
                self.source_gate(run.run_id, run.load_ts)
            if known is not None:
                report = reports.get(run, report)
                if report is None:
                    self.skipped_model_gate(run.run_id)
                else:
                    self._record(run.run_id, "model", report)

    def run_stages(self, run_id: int, load_ts: dt.datetime, stop_after: str | None = None) -> RunResult:
        """One hourly run; ``stop_after`` names the last stage to execute.

        A failing source gate skips every model of the run (their checks are
        reported as NULL); a failing model gate is reported and nothing is
        rolled back.
        """
        res = RunResult(load_ts)
        whole_model = len(self.entities) == len(ENTITIES)

        def gate_sources() -> bool:
            if self.source_checks:
                res.source_report = self.source_gate(run_id, load_ts)
            res.source_passed = all((r["failures"] or 0) == 0 for r in res.source_report)
            if not res.source_passed and self.model_checks:
                self.skipped_model_gate(run_id)
            return res.source_passed

        def gate_models() -> None:
            if self.model_checks and whole_model:
                res.model_report = self.model_gate(run_id)

        def layer(name_of, step):
            return lambda: self._steps([(name_of(e), lambda e=e: step(e)) for e in self.entities], res)

        versions: list[tuple[str, Callable[[], None] | None]] = []

        def from_silver() -> None:
            """Dimensions, fact and histories only read silver: all are written side by side, the histories unseen as yet."""
            steps = [] if "dimensions" in self.skip else [(dim_name(e), lambda e=e: self.dimension(e)) for e in self.entities]
            if whole_model and stop_after != "dimensions":
                steps.append((FACT, self.fact))
            if stop_after in (None, "snapshots", "model_gate"):
                write = lambda e: versions.append((snapshot_name(e), self.snapshot(e)))
                steps += [("", lambda e=e: write(e)) for e in self.entities]
            self._steps(steps, res)

        def publish_versions() -> None:
            for name, publish in versions:
                if publish:
                    publish()
                    res.written.append(name)

        work = {
            "load": lambda: None,
            "source_gate": gate_sources,
            "bronze": layer(bronze_name, lambda e: self.bronze(e, load_ts)),
            "silver": layer(silver_name, self.silver),
            "dimensions": from_silver,
            "fact": lambda: None,
            "mart": lambda: self._steps([(MART, self.mart)] if whole_model else [], res),
            "snapshots": publish_versions,
            "model_gate": gate_models,
        }
        for stage in STAGES:
            if work[stage]() is False:
                break
            res.stages.append(stage)
            if stage == stop_after:
                break
        return res


def load_times(log: DataFrame) -> list[dt.datetime]:
    """The distinct load times in a raw log, one for each run that loaded rows, in order."""
    return sorted(r["created_at"] for r in log.select("created_at").distinct().collect())


def store_from_logs(wh: Warehouse, raw: Mapping[str, DataFrame], until: dt.datetime) -> None:
    """Fill an empty warehouse as its runs up to ``until`` would have left it, in one pass for each table.

    This is how a warehouse starts from a long archive; later runs go on from the marks that it stores.
    """
    logs = {e.name: raw[e.name].where(F.col("created_at") <= ts_literal(until)) for e in ENTITIES}

    def merge(name: str, rows: DataFrame, e: Entity, mark: dt.datetime) -> None:
        wh.merge(name, wh.placed(rows, e.key), e.key, mark)

    for e in ENTITIES:
        loads = load_times(logs[e.name])
        if loads:
            newest = loads[-1]
            wh.append_loads(bronze_name(e), logs[e.name], loads)
            bronze = wh.read(bronze_name(e))
            merge(silver_name(e), M.silver_from_log(bronze, e), e, newest)
            merge(dim_name(e), M.DIMENSION[e.name](wh.read(silver_name(e))), e, newest)
            versions = M.snapshot_from_log(bronze, e)
            settled = F.when(F.col("valid_to") == open_end(), F.col(BUCKET)).otherwise(SETTLED)
            wh.merge(snapshot_name(e), wh.placed(versions, e.key).withColumn(BUCKET, settled), e.key, newest)
    if wh.exists(silver_name(BOOKINGS)):
        fact = M.fact_from_logs(logs["bookings"], logs["listings"], logs["hosts"])
        merge(FACT, fact, BOOKINGS, wh.mark(silver_name(BOOKINGS)))


def run_schedule(refresh: Refresh, runs: DataFrame, honor_stops: bool = True) -> None:
    """Execute every scheduled run of ``runs`` (run_id, load_ts, stopped_after) in order.

    The schedule is one row per hour, so it is read to the driver; each run's
    work is distributed Spark jobs.  After a run that stopped, the next one
    knows nothing but the stored tables.
    """
    due: list[Run] = []
    for r in runs.orderBy("run_id").collect():
        stop = r["stopped_after"] if honor_stops and "stopped_after" in r.asDict() else None
        due.append(Run(int(r["run_id"]), r["load_ts"], stop))
        if stop:
            refresh.run_all(due)
            refresh, due = refresh.reopened(), []
    refresh.run_all(due)
