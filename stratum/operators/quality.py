"""Declarative data-quality checks.

A check returns its violations; no rows (or zero failures) is a pass.  Checks
are data: :class:`Check` rows are grouped so that every NULL and emptiness
check on one table shares a single scan, while uniqueness and relationship
checks each run one aggregate or anti join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_CHECKS = ("source_not_null", "not_null")
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


class GateFailed(RuntimeError):
    """Raised when a gate's suite reports failures; carries the report rows."""

    def __init__(self, gate: str, failing: list):
        self.gate = gate
        self.failing = failing
        names = ", ".join(f"{r['check_name']}({r['table_name']}.{r['column_name']})={r['failures']}" for r in failing)
        super().__init__(f"{gate} gate failed: {names}")


@dataclass(frozen=True)
class Check:
    """One data test: its type, table, column and, for relationships, the parent."""

    check_type: str
    table_name: str
    column_name: str | None = None
    parent_table: str | None = None
    parent_column: str | None = None
    rule_id: int | None = None


def duplicate_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` value is absent from ``parent.parent_column``."""
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def _one_table_scan(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """NULL and emptiness checks of one table in a single aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(checks):
        if c.check_type in NULL_CHECKS:
            aggs.append(F.count_if(F.col(c.column_name).isNull()).alias(f"_c{i}"))
    counted = df.agg(*aggs)
    rows = []
    for i, c in enumerate(checks):
        failures = (
            F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0))
            if c.check_type == "not_empty"
            else F.col(f"_c{i}")
        )
        rows.append(
            F.struct(
                F.lit(c.rule_id).cast("bigint").alias("rule_id"),
                F.lit(c.check_type).alias("check_name"),
                F.lit(table).alias("table_name"),
                F.lit(c.column_name).cast("string").alias("column_name"),
                failures.cast("bigint").alias("failures"),
            )
        )
    return counted.select(F.inline(F.array(*rows)))


def _single(c: Check, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(c.rule_id).cast("bigint").alias("rule_id"),
        F.lit(c.check_type).alias("check_name"),
        F.lit(c.table_name).alias("table_name"),
        F.lit(c.column_name).cast("string").alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def run_checks(checks: Iterable[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate checks against named tables; one report row per check.

    Failures: NULL checks count NULL rows; ``not_empty`` is 1 for an empty
    table; ``unique`` counts distinct non-NULL values occurring more than
    once; ``relationships`` counts rows whose non-NULL value has no parent.
    """
    checks = list(checks)
    by_table: dict[str, list[Check]] = defaultdict(list)
    parts: list[DataFrame] = []
    for c in checks:
        if c.check_type in (*NULL_CHECKS, "not_empty"):
            by_table[c.table_name].append(c)
        elif c.check_type == "unique":
            dup = duplicate_values(tables[c.table_name], c.column_name)
            parts.append(_single(c, dup.agg(F.count(F.lit(1)).alias("failures"))))
        elif c.check_type == "relationships":
            bad = orphan_rows(tables[c.table_name], c.column_name, tables[c.parent_table], c.parent_column)
            parts.append(_single(c, bad.agg(F.count(F.lit(1)).alias("failures"))))
        else:
            raise ValueError(f"unknown check type {c.check_type!r}")
    for table, group in by_table.items():
        parts.append(_one_table_scan(table, tables[table], group))
    if not parts:
        raise ValueError("no checks to run")
    return reduce(DataFrame.unionByName, parts)


def _once_more(runs: str) -> Column:
    """The runs in which a value occurs more than once, from ``_rows``: how many rows stood in the same runs."""
    step = lambda seen, row: F.struct(
        seen["once"].bitwiseOR(row[runs]).alias("once"),
        seen["more"].bitwiseOR(F.when(row["n"] > 1, row[runs]).otherwise(seen["once"].bitwiseAND(row[runs]))).alias("more"),
    )
    none = F.lit(0).cast("bigint")
    return F.aggregate("_rows", F.struct(none.alias("once"), none.alias("more")), step, lambda seen: seen["more"])


def run_checks_by_run(checks: Sequence[Check], tables: Mapping[str, DataFrame], runs: str, count: int) -> list[list[tuple]]:
    """The report rows of :func:`run_checks` for each of ``count`` runs, from one pass over the tables' histories.

    Bit ``i`` of the column ``runs`` says whether a row stood after run ``i``.  Rows that fail a check are counted by the
    runs in which they do; these counts, at most one for each first and last run, are added up here.
    """
    size = F.count(F.lit(1)).alias("n")
    parts: list[DataFrame] = []
    for i, c in enumerate(checks):
        rows = tables[c.table_name]
        if c.check_type in NULL_CHECKS:
            rows = rows.where(F.col(c.column_name).isNull())
        elif c.check_type == "unique":
            counted = rows.where(F.col(c.column_name).isNotNull()).groupBy(c.column_name, runs).agg(size)
            rows = counted.groupBy(c.column_name).agg(F.collect_list(F.struct(runs, "n")).alias("_rows")).select(_once_more(runs).alias(runs))
        elif c.check_type == "relationships":
            parents = tables[c.parent_table].groupBy(F.col(c.parent_column).alias("_parent_key")).agg(F.bit_or(runs).alias("_known"))
            joined = rows.where(F.col(c.column_name).isNotNull()).join(parents, F.col(c.column_name) == F.col("_parent_key"), "left")
            rows = joined.select(F.col(runs).bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0).cast("bigint")))).alias(runs))
        elif c.check_type != "not_empty":
            raise ValueError(f"unknown check type {c.check_type!r}")
        parts.append(rows.groupBy(runs).agg(size).select(F.lit(i).alias("check"), runs, "n"))
    found = [[0] * len(checks) for _ in range(count)]
    for check, bits, n in reduce(DataFrame.unionByName, parts).collect():
        for run in range(count):
            found[run][check] += n * (bits >> run & 1)
    failures = lambda c, n: int(n == 0) if c.check_type == "not_empty" else n
    return [[(c.rule_id, c.check_type, c.table_name, c.column_name, failures(c, n)) for c, n in zip(checks, row)] for row in found]


def checks_from_rules(rules: DataFrame, gate: str | None = None) -> list[Check]:
    """Read a rules table (rule_id, check_type, table_name, column_name, parent_*, gate).

    The rules table is configuration, a handful of rows, so it is read to the
    driver; every check it declares runs as a distributed Spark job.
    """
    if gate is not None:
        rules = rules.where(F.col("gate") == gate)
    return [
        Check(
            r["check_type"],
            r["table_name"],
            r["column_name"],
            r["parent_table"],
            r["parent_column"],
            r["rule_id"],
        )
        for r in rules.orderBy("rule_id").collect()
    ]


def enforce(report: DataFrame, gate: str) -> list:
    """Raise :class:`GateFailed` when any check in ``report`` has failures."""
    failing = [r.asDict() for r in report.where(F.col("failures") > 0).collect()]
    if failing:
        raise GateFailed(gate, failing)
    return failing
