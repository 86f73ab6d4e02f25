"""Landing files: selection by path pattern, parsing into typed raw rows, and loads.

Landing data is handled as *lines*: ``file_path, line_no, line_text,
landed_at``, one row per line of a delivered CSV file.  :func:`read_landing`
turns a folder of real files into that shape; stored line tables are used
as they are.  A file's first line is its header and is skipped; fields bind
to the entity's raw columns by position (missing ones NULL, extras and the
sender's own trailing ``created_at`` dropped).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.csv import fails, line_values, typed
from stratum.functions.expressions import ts_literal
from stratum.schemas import ENTITIES, Entity

LINE_COLUMNS = ["file_path", "line_no", "line_text", "landed_at"]


class LoadFailed(RuntimeError):
    """A batch load met a value that does not convert; nothing was appended."""


def batch_pattern(entity: Entity) -> str:
    """Whole-path pattern of the hourly batch load: the entity's folder, ``<name>`` or ``<name>_*``."""
    return f"^landing/{entity.name}/.*{entity.name}(_.*)?\\.csv$"


def stream_pattern(entity: Entity) -> str:
    """Whole-path pattern of the continuous load: any folder, the name anywhere."""
    return f"^.*{entity.name}.*\\.csv$"


def read_landing(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Lines of every file under ``root`` with their 1-based numbers and arrival time.

    Each file is read whole (``wholetext``) so line numbers are exact; paths
    are made relative to ``relative_to`` (default: the parent of ``root``).
    """
    base = (relative_to or root.rstrip("/").rsplit("/", 1)[0]).rstrip("/") + "/"
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("value", F.col("_metadata.file_path").alias("_abs"), F.col("_metadata.file_modification_time").alias("landed_at"))
    )
    return lines_of_files(files, base)


def lines_of_files(files: DataFrame, base: str) -> DataFrame:
    """Split whole-file rows (``value, _abs, landed_at``) into numbered lines."""
    rel = F.regexp_replace(F.col("_abs"), r"^.*?" + _escape(base.split("://")[-1].lstrip("/")), "")
    split = files.select(
        rel.alias("file_path"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_i", "line_text"),
    )
    return split.select("file_path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line_text", "landed_at")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def files_of(lines: DataFrame) -> DataFrame:
    """One row per file: path, arrival time and number of lines (header included)."""
    return lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))


def stream_entity(path: F.Column) -> F.Column:
    """The first entity whose stream pattern the whole path matches, else NULL."""
    out = F.lit(None).cast("string")
    for e in reversed(ENTITIES):
        out = F.when(path.rlike(stream_pattern(e)), F.lit(e.name)).otherwise(out)
    return out


def batch_entity(path: F.Column) -> F.Column:
    """The entity whose batch pattern the whole path matches, else NULL."""
    out = F.lit(None).cast("string")
    for e in reversed(ENTITIES):
        out = F.when(path.rlike(batch_pattern(e)), F.lit(e.name)).otherwise(out)
    return out


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but the header, with its field values split out."""
    return lines.where(F.col("line_no") > 1).select(
        "file_path", "line_no", "landed_at", line_values(F.col("line_text")).alias("fields")
    )


def bind(parsed: DataFrame, entity: Entity) -> DataFrame:
    """Fields bound by position to the entity's file columns, still as text."""
    return parsed.select(
        "file_path",
        "line_no",
        "landed_at",
        *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(entity.file_columns)],
    )


def bad_fields(bound: DataFrame, entity: Entity) -> DataFrame:
    """``(file_path, line_no, column_name, raw_value)`` for every field that fails to convert."""
    checks = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("raw_value"), fails(F.col(f.name), f.dataType).alias("bad"))
        for f in entity.schema.fields
        if f.name in entity.file_columns
    ]
    exploded = bound.select("file_path", "line_no", F.inline(F.array(*checks)))
    return exploded.where("bad").drop("bad")


def typed_rows(bound: DataFrame, entity: Entity, load_ts: dt.datetime | F.Column, strict: bool = True) -> DataFrame:
    """Raw rows cast to the entity's schema, stamped with the load time.

    With ``strict`` a value that does not convert raises inside the job that
    consumes the rows, naming its file and line, so a write of these rows
    fails as a whole and commits nothing.
    """
    cols = []
    for f in entity.schema.fields:
        if f.name == "created_at":
            stamp = load_ts if isinstance(load_ts, F.Column) else ts_literal(load_ts)
            cols.append(stamp.cast("timestamp_ntz").alias("created_at"))
            continue
        value = typed(F.col(f.name), f.dataType)
        if strict:
            bad = F.col(f.name).isNotNull() & value.isNull()
            message = F.concat(
                F.lit(f"cannot load {entity.name}: column {f.name} value '"),
                F.col(f.name),
                F.lit("' in "),
                F.col("file_path"),
                F.lit(" line "),
                F.col("line_no").cast("string"),
            )
            value = F.when(bad, F.raise_error(message).cast(f.dataType)).otherwise(value)
        cols.append(value.cast(f.dataType).alias(f.name))
    return bound.select(*cols)


def select_files(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.where(F.col("file_path").rlike(pattern))


def batch_rows(lines: DataFrame, entity: Entity, load_ts: dt.datetime, strict: bool = True) -> DataFrame:
    """Typed rows of every file the entity's batch pattern selects."""
    return typed_rows(bind(data_lines(select_files(lines, batch_pattern(entity))), entity), entity, load_ts, strict)


def write_load(rows: DataFrame, write) -> None:
    """Run a load's write; a conversion error anywhere fails it and nothing is committed."""
    try:
        write(rows)
    except Exception as exc:
        text = str(exc)
        if "cannot load" in text:
            start = text.index("cannot load")
            raise LoadFailed(text[start : start + 300].splitlines()[0]) from None
        raise


def bad_value_report(lines: DataFrame) -> DataFrame:
    """Every field of batch-selected files that would fail the typed load."""
    parts = []
    for e in ENTITIES:
        bound = bind(data_lines(select_files(lines, batch_pattern(e))), e)
        parts.append(bad_fields(bound, e).select(F.lit(e.name).alias("entity"), "*"))
    return reduce(DataFrame.unionByName, parts)


def file_bad_counts(lines: DataFrame) -> DataFrame:
    """Per file with a stream entity: number of fields failing under that entity's schema."""
    tagged = data_lines(lines).withColumn("_entity", stream_entity(F.col("file_path")))
    parts = []
    for e in ENTITIES:
        bound = bind(tagged.where(F.col("_entity") == e.name), e)
        parts.append(bad_fields(bound, e).groupBy("file_path").agg(F.count(F.lit(1)).alias("bad_fields")))
    return reduce(DataFrame.unionByName, parts)


def assign_runs(rows: DataFrame, runs: DataFrame, time: str = "landed_at") -> DataFrame:
    """Attach to each row the first run at or after its ``time``: ``run_id`` and ``load_ts``, NULL after the last run.

    The schedule is one row per hourly run, bounded by calendar time rather than data volume.  It is read to the driver
    in order, and each row finds its run by binary search.
    """
    schedule = runs.select("run_id", "load_ts").orderBy("load_ts").toArrow()
    ids, times = schedule.column("run_id").combine_chunks(), schedule.column("load_ts").combine_chunks()

    @F.arrow_udf("struct<run_id: bigint, load_ts: timestamp_ntz>")
    def first_run(at: pa.Array) -> pa.Array:
        place = np.searchsorted(times.to_numpy(zero_copy_only=False), at.cast(times.type).to_numpy(zero_copy_only=False))
        place = pa.array(place, mask=(place == len(times)) | at.is_null().to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([ids.take(place), times.take(place)], ["run_id", "load_ts"])

    return rows.withColumn("_run", first_run(time)).select(*rows.columns, "_run.run_id", "_run.load_ts")
