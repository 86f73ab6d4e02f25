"""A folder of named Parquet tables that are rebuilt, extended or merged by key, run by run.

Plain Parquet has no ``MERGE``, and a table cannot be overwritten while the same job reads it.  So every write goes to
a new folder of its table, and a small state file then names the folders that make up the table, its schema and its
mark, the newest load time it holds.  The newest state file is the table: a write that stopped half-way is never seen,
another session goes on from the stored marks, and earlier states stay readable.  One writer per warehouse, as with one
active run.

Tables merged by key lie in buckets of the key's hash.  A merge writes the buckets that its rows fall into and leaves
the files of all others as they are.  An upsert writes its own rows only, beside those of earlier writes, and readers take
the newest row of each key.  So what a run writes goes by what it delivers, not by what the table holds.

When several loads wait, one job writes the rows of all, each load to a folder of its own.  They are then published load
by load, so a table goes through the same states as if they had come one at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.functions.expressions import ts_literal
from stratum.operators.incremental import latest_per_key

BUCKET = "key_bucket"
# The load that a row came with, as microseconds since 1970.
LOAD = "load_micros"
EPOCH = dt.datetime(1970, 1, 1)
# When a row of a history came, and when the next one of its key did.
SINCE, UNTIL = "_since", "_until"
# The bucket of rows that no later merge looks at again.
SETTLED = -1
# How many upserts lie beside each other before a table is put together again.
MOST_LAYERS = 32
# How much of a table's source a bucket is to hold, and how much of the table a task of a merge writes.
BUCKET_BYTES, TASK_BYTES = 1 << 30, 128 << 20


@dataclass(frozen=True)
class Part:
    """One folder of a table: rows of one bucket of keys, or (``bucket`` None) any rows, and the newest load time then."""

    folder: str
    bucket: int | None = None
    mark: dt.datetime | None = None


@dataclass(frozen=True)
class State:
    """What a table consists of after its ``version``-th write."""

    version: int
    schema: StructType
    parts: tuple[Part, ...]
    mark: dt.datetime | None
    key: str | None = None
    time: str | None = None

    def to_json(self) -> str:
        text = lambda t: t and t.isoformat()
        parts = [[p.folder, p.bucket, text(p.mark)] for p in self.parts]
        stored = {"version": self.version, "mark": text(self.mark), "parts": parts, "schema": self.schema.jsonValue()}
        return json.dumps(stored | {"key": self.key, "time": self.time})

    @classmethod
    def from_json(cls, text: str) -> State:
        stored = json.loads(text)
        time = lambda t: t and dt.datetime.fromisoformat(t)
        parts = tuple(Part(folder, bucket, time(mark)) for folder, bucket, mark in stored["parts"])
        return cls(stored["version"], StructType.fromJson(stored["schema"]), parts, time(stored["mark"]), stored.get("key"), stored.get("time"))


@dataclass(frozen=True)
class History:
    """The rows that a table had at some time, with the loads that brought and replaced them; known from ``first`` on."""

    rows: DataFrame
    first: dt.datetime

    def standing(self, times: Sequence[dt.datetime], runs: str) -> DataFrame:
        """The rows that stood at some of ``times`` (in order, 63 at most); bit ``i`` of the column ``runs`` is for ``times[i]``."""
        earlier = lambda c: " + ".join(f"int(timestamp_ntz '{t}' < {c})" for t in times)
        since, until = f"shiftleft(-1L, {earlier(SINCE)})", f"shiftleft(-1L, coalesce({earlier(UNTIL)}, {len(times)}))"
        return self.rows.withColumn(runs, F.expr(f"{since} & ~{until}")).where(F.col(runs) != 0).drop(SINCE, UNTIL)


class Warehouse:
    """Tables under ``root``.  ``buckets`` is how many a merged table has, see :func:`buckets_for`.

    The number is fixed with the first merge into a warehouse: later sessions take the stored one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self._states: dict[str, State | None] = {}
        stored = self._names("_buckets")
        self.buckets = int(stored[0]) if stored else buckets
        self._counted = bool(stored)
        self._first_merge = Lock()

    # -- file-system helpers (Hadoop FileSystem, so any cluster store works)
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def path_exists(self, path: str) -> bool:
        """Whether a file or folder exists, on whatever file system holds it."""
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _names(self, folder: str) -> list[str]:
        """Names of the finished files in a folder of the warehouse, in order."""
        fs, p = self._fs_path(f"{self.root}/{folder}")
        found = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(name for name in found if not name.startswith((".", "_")))

    def _store(self, path: str, text: str) -> None:
        """Write a small file, which appears under its name when it is complete."""
        fs, p = self._fs_path(f"{self.root}/{path}")
        _, draft = self._fs_path(f"{self.root}/{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if fs.exists(p) or not fs.rename(draft, p):
            raise RuntimeError(f"{p} was written by another session")

    # -- states
    def state(self, name: str, version: int | None = None) -> State | None:
        """The table's state, or that after an earlier write; None if it was never written."""
        if version is None and self._states.get(name):
            return self._states[name]
        states = [n for n in self._names(f"{name}/_states") if version is None or int(n) == version]
        if not states:
            return None
        fs, p = self._fs_path(f"{self.root}/{name}/_states/{states[-1]}")
        stream = fs.open(p)
        found = State.from_json(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        if version is None:
            self._states[name] = found
        return found

    def _commit(self, name: str, schema: StructType, parts: Iterable[Part], mark: dt.datetime | None, *layered_by: str) -> None:
        before = self.state(name)
        key, time = layered_by or ((before.key, before.time) if before else (None, None))
        state = State(before.version + 1 if before else 1, schema, tuple(parts), mark, key, time)
        self._store(f"{name}/_states/{state.version:08d}", state.to_json())
        self._states[name] = state

    def version(self, name: str) -> int | None:
        state = self.state(name)
        return state.version if state else None

    def exists(self, name: str) -> bool:
        return self.state(name) is not None

    def mark(self, name: str) -> dt.datetime | None:
        """The newest load time in a table, as given with its writes."""
        state = self.state(name)
        return state.mark if state else None

    # -- reading
    def _stored(self, name: str, schema: StructType, parts: Iterable[Part]) -> DataFrame:
        """All rows in some parts of a table, also those that later ones replace."""
        paths = [f"{self.root}/{name}/{part.folder}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _rows(self, name: str, state: State, parts: Iterable[Part]) -> DataFrame:
        """The rows of some parts; of a key that several parts of a bucket have, the newest."""
        parts = list(parts)
        layers = [p for p in parts if p.bucket not in (None, SETTLED)]
        if len(layers) == len({p.bucket for p in layers}):
            return self._stored(name, state.schema, parts)
        newest = latest_per_key(self._stored(name, state.schema, layers), state.key, state.time)
        others = [p for p in parts if p not in layers]
        return newest.unionByName(self._stored(name, state.schema, others)) if others else newest

    def read(self, name: str, version: int | None = None, newer_than: dt.datetime | None = None) -> DataFrame | None:
        """The table as it is, or as it was after an earlier write; None if never written.

        With ``newer_than``, folders that were appended with a mark up to that time are left out.
        """
        state = self.state(name, version)
        if state is None:
            return None
        return self._rows(name, state, [p for p in state.parts if newer_than is None or p.mark is None or p.mark > newer_than])

    def loads_since(self, name: str, since: dt.datetime | None) -> list[dt.datetime]:
        """The load times after ``since`` of which a table holds rows, in order."""
        return sorted({p.mark for p in self.state(name).parts if p.mark and (since is None or p.mark > since)})

    def read_loads(self, name: str, since: dt.datetime | None) -> DataFrame:
        """The rows that each load after ``since`` brought, also those that later loads replace."""
        state = self.state(name)
        return self._stored(name, state.schema, [p for p in state.parts if since is None or p.mark is None or p.mark > since])

    def read_newer(self, name: str, since: dt.datetime | None, time: str = "created_at") -> DataFrame:
        """The rows with a ``time`` after ``since``, from the folders that can hold some."""
        state = self.state(name)
        parts = [p for p in state.parts if since is None or p.mark is None or p.mark > since]
        rows = self._rows(name, state, parts)
        # Where a write ended at ``since``, those after it hold newer rows only.
        apart = since is None or (all(p.mark for p in parts) and any(p.mark == since for p in state.parts))
        return rows if apart else rows.where(F.col(time) > ts_literal(since))

    def read_buckets(self, name: str, buckets: Iterable[int]) -> DataFrame | None:
        """The rows of a merged table in some buckets of its key."""
        state, chosen = self.state(name), set(buckets)
        return None if state is None else self._rows(name, state, [p for p in state.parts if p.bucket in chosen])

    def history(self, name: str) -> History | None:
        """The table as it was after each load, as far back as layers were not joined.

        The rows of all loads are stored once more, with the time at which the next row of their key came.
        """
        state = self.state(name)
        if state is None:
            return None
        if state.key is None:
            always = self.read(name).withColumn(SINCE, F.lit(EPOCH).cast("timestamp_ntz"))
            return History(always.withColumn(UNTIL, F.lit(None).cast("timestamp_ntz")), EPOCH)
        following = F.lead(state.time).over(Window.partitionBy(state.key).orderBy(state.time))
        rows = self.read_loads(name, None).withColumn(SINCE, F.col(state.time)).withColumn(UNTIL, following)
        apart = all(p.mark for p in state.parts)
        return History(self.overwrite(f"{name}_by_load", rows), min((p.mark for p in state.parts), default=EPOCH) if apart else EPOCH)

    # -- writing
    def _new_folder(self, name: str) -> str:
        return f"v{(self.version(name) or 0) + 1:06d}-{uuid.uuid4().hex[:8]}"

    def prepare(self, name: str, df: DataFrame, mark: dt.datetime | None = None) -> Callable[[], None]:
        """Write ``df``; the returned function puts it in place of the whole table."""
        folder = self._new_folder(name)
        df.write.parquet(f"{self.root}/{name}/{folder}")
        return lambda: self._commit(name, df.schema, [Part(folder)], mark)

    def overwrite_for_loads(self, name: str, rows: DataFrame, runs: str, loads: Sequence[dt.datetime], order: str) -> None:
        """A replacement of the whole table for each of several loads; one job writes them all.

        Bit ``i`` of the column ``runs`` says whether a row belongs to the table of ``loads[i]``.  Each is sorted by ``order``.
        """
        folder, bits = self._new_folder(name), F.array(*[F.when(F.col(runs).bitwiseAND(F.lit(1 << i)) != 0, micros(t)) for i, t in enumerate(loads)])
        each = rows.withColumn(LOAD, F.explode(F.array_compact(bits))).drop(runs)
        each.sortWithinPartitions(LOAD, order).write.partitionBy(LOAD).parquet(f"{self.root}/{name}/{folder}")
        written = self._names(f"{name}/{folder}")
        for load in loads:
            own = f"{LOAD}={micros(load)}"
            self._commit(name, rows.drop(runs).schema, [Part(f"{folder}/{own}")] if own in written else [], load)

    def overwrite(self, name: str, df: DataFrame, mark: dt.datetime | None = None) -> DataFrame:
        """Replace the whole table by ``df`` and return a reader of it."""
        self.prepare(name, df, mark)()
        return self.read(name)

    def append(self, name: str, df: DataFrame, mark: dt.datetime | None = None) -> DataFrame:
        """Add rows, which are the table's newest up to ``mark``; creates the table if needed."""
        folder, before = self._new_folder(name), self.state(name)
        df.write.parquet(f"{self.root}/{name}/{folder}")
        parts = (*(before.parts if before else ()), Part(folder, None, mark))
        self._commit(name, before.schema if before else df.schema, parts, mark or (before.mark if before else None))
        return self.read(name)

    def append_loads(self, name: str, df: DataFrame, loads: Sequence[dt.datetime], time: str = "created_at") -> None:
        """An :meth:`append` for each of several loads, whose rows have its time; one job writes them all."""
        if len(loads) == 1:
            self.append(name, df, loads[0])
            return
        folder, before = self._new_folder(name), self.state(name)
        rows = df.withColumn(LOAD, load_of(F.col(time))).hint("rebalance", LOAD)
        rows.write.partitionBy(LOAD).parquet(f"{self.root}/{name}/{folder}")
        parts = list(before.parts) if before else []
        for load in loads:
            parts.append(Part(f"{folder}/{LOAD}={micros(load)}", None, load))
            self._commit(name, before.schema if before else df.schema, parts, load)

    def take_out_load(self, name: str, load_ts: dt.datetime, time: str = "created_at") -> None:
        """Take the rows of one load out of an appended table.

        Loads that lie in folders of their own are left as they are; only without such folders is the table rewritten.
        """
        state = self.state(name)
        if all(p.mark for p in state.parts) and self.loads_apart(name, load_ts, time):
            self._commit(name, state.schema, [p for p in state.parts if p.mark != load_ts], state.mark)
        else:
            self.overwrite(name, self.read(name).where(F.col(time) != ts_literal(load_ts)), state.mark)

    def loads_apart(self, name: str, load_ts: dt.datetime, time: str) -> bool:
        """Whether the rows with one load time, and no others, are in the folders with that mark."""
        state, same = self.state(name), F.col(time) == ts_literal(load_ts)
        own, others = ([p for p in state.parts if (p.mark == load_ts) == of_load] for of_load in (True, False))
        return self._stored(name, state.schema, own).where(~same).isEmpty() and self._stored(name, state.schema, others).where(same).isEmpty()

    def create_empty(self, name: str, df: DataFrame) -> DataFrame:
        """Create (or replace with a new empty version) a typed table with no rows."""
        self._commit(name, df.schema, [], None)
        return self.read(name)

    def with_bucket(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with the bucket of each key."""
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int"))

    def placed(self, rows: DataFrame, key: str) -> DataFrame:
        """As :meth:`with_bucket`, with the rows of a bucket in the same tasks, so that each bucket gets few files."""
        placed = self.with_bucket(rows, key)
        return placed if self.buckets == 1 else placed.hint("rebalance", BUCKET)

    def touched(self, placed: DataFrame) -> list[int]:
        """The buckets that placed rows fall into."""
        return [0] if self.buckets == 1 else sorted(placed.agg(F.collect_set(BUCKET)).first()[0])

    def _written(self, name: str, folder: str) -> list[Part]:
        """The buckets that a write has filled."""
        return [Part(f"{folder}/{n}", int(n.split("=")[1])) for n in self._names(f"{name}/{folder}") if n.startswith(BUCKET)]

    def replace(self, name: str, placed: DataFrame) -> None:
        """Replace a whole merged table by rows with buckets."""
        folder = self._new_folder(name)
        placed.write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{folder}")
        self._commit(name, placed.drop(BUCKET).schema, self._written(name, folder), self.mark(name))

    def _fix_buckets(self) -> None:
        with self._first_merge:
            if not self._counted:
                self._store(f"_buckets/{self.buckets}", "")
                self._counted = True

    def upsert(
        self,
        name: str,
        delta: DataFrame,
        key: str,
        mark: dt.datetime | None,
        time: str = "created_at",
        settle: Callable[[DataFrame], DataFrame] | None = None,
        commit: bool = True,
    ) -> Callable[[], None]:
        """As :meth:`merge`, for rows (without buckets) whose ``time`` is later than that of all rows stored before.

        ``delta`` is all that is written, and with ``settle`` the rows that it replaces.  After ``MOST_LAYERS`` upserts,
        the rows in the buckets are written together again.
        """
        self._fix_buckets()
        folder, before = self._new_folder(name), self.state(name)
        rows, stored = self.placed(delta, key), before.parts if before else ()
        if settle and before:
            new = delta.select(F.col(key).alias("_key"), F.struct(key, time).alias("_new"))
            layers = self._stored(name, before.schema, [p for p in stored if p.bucket != SETTLED])
            replaced = latest_per_key(layers.join(new, layers[key].eqNullSafe(new["_key"])).drop("_key"), key, time)
            rows = rows.unionByName(settle(replaced.withColumn(BUCKET, F.lit(SETTLED))).select(*rows.columns))
        rows.write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{folder}")

        def publish() -> None:
            parts = (*stored, *(Part(p.folder, p.bucket, mark) for p in self._written(name, folder)))
            self._commit(name, before.schema if before else delta.schema, parts, mark, key, time)
            self.join_layers(name)

        if commit:
            publish()
        return publish

    def upsert_loads(
        self,
        name: str,
        delta: DataFrame,
        key: str,
        loads: Sequence[dt.datetime],
        time: str = "created_at",
        settle: Callable[[DataFrame], DataFrame] | None = None,
        commit: bool = True,
    ) -> Callable[[], None]:
        """An :meth:`upsert` for each of several loads, whose rows have its time; one job writes them all.

        ``delta`` has one row per key and load.  A row is replaced by that of the key's next load, wherever that comes
        from.  Layers stay apart until :meth:`join_layers`, so that the states in between can be read.
        """
        if len(loads) == 1:
            return self.upsert(name, delta, key, loads[0], time, settle, commit)
        self._fix_buckets()
        folder, before = self._new_folder(name), self.state(name)
        rows = self.with_bucket(delta, key).withColumn(LOAD, load_of(F.col(time)))
        if settle:
            versions = delta
            if before:
                layers = self._stored(name, before.schema, [p for p in before.parts if p.bucket != SETTLED])
                new = delta.select(F.col(key).alias("_key"))
                found = layers.join(new, layers[key].eqNullSafe(new["_key"]), "left_semi")
                versions = latest_per_key(found, key, time).unionByName(delta)
            following = F.lead(F.struct(key, time)).over(Window.partitionBy(key).orderBy(time))
            replaced = versions.withColumn("_new", following).where(F.col("_new").isNotNull())
            closed = settle(replaced.withColumn(BUCKET, F.lit(SETTLED)))
            rows = rows.unionByName(closed.withColumn(LOAD, load_of(F.col(f"_new.{time}"))).select(*rows.columns))
        rows.hint("rebalance", LOAD, BUCKET).write.partitionBy(LOAD, BUCKET).parquet(f"{self.root}/{name}/{folder}")

        def publish() -> None:
            parts = list(before.parts) if before else []
            for load in loads:
                written = self._written(name, f"{folder}/{LOAD}={micros(load)}")
                parts += [Part(p.folder, p.bucket, load) for p in written]
                self._commit(name, before.schema if before else delta.schema, parts, load, key, time)

        if commit:
            publish()
        return publish

    def join_layers(self, name: str) -> None:
        """Write the rows in the buckets of a table together, one for each key, once there are many layers of them."""
        folder, state = self._new_folder(name), self.state(name)
        if state is None or len({p.folder.rpartition("/")[0] for p in state.parts if p.bucket not in (None, SETTLED)}) <= MOST_LAYERS:
            return
        settled = [p for p in state.parts if p.bucket == SETTLED]
        rows = self._rows(name, state, [p for p in state.parts if p.bucket != SETTLED])
        self.placed(rows, state.key).write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{folder}")
        joined = [Part(p.folder, p.bucket, state.mark) for p in self._written(name, folder)]
        self._commit(name, state.schema, [*settled, *joined], state.mark)

    def merge(
        self,
        name: str,
        delta: DataFrame,
        key: str,
        mark: dt.datetime | None = None,
        touched: Iterable[int] | None = None,
        keys: DataFrame | None = None,
        settle: Callable[[DataFrame], DataFrame] | None = None,
        commit: bool = True,
    ) -> Callable[[], None]:
        """Put the rows of ``delta`` (with buckets, one row per key at most) in place of those with the same key.

        A match takes the new row whole, NULLs included, and nothing is deleted; NULL keys are equal to each other.
        Only buckets in ``touched``, those of ``delta``, are written, and of them only ``delta`` is ever shuffled.  ``keys``
        has the keys of ``delta``, if they are cheaper to get elsewhere.

        With ``settle``, replaced rows are not dropped: it makes of them, joined to the row of ``keys`` that replaces them
        (as ``_new``), what is stored for good beside the buckets.  With ``commit`` off, the table changes when the
        returned function is called.
        """
        folder, before = self._new_folder(name), self.state(name)
        touched = set(() if before is None else self.touched(delta) if touched is None else touched)
        self._fix_buckets()
        merged, old = delta, [p for p in (before.parts if before else ()) if p.bucket in touched]
        if old:
            stored, keys = self._rows(name, before, old), delta if keys is None else keys
            new = keys.select(F.col(key).alias("_key"), *([F.struct(*keys.columns).alias("_new")] if settle else []))
            same = stored[key].eqNullSafe(new["_key"])
            kept = stored.join(new, same, "left" if settle else "left_anti")
            kept = self.with_bucket(kept, key)
            if settle:
                kept = settle(kept.withColumn(BUCKET, F.when(F.col("_new").isNull(), F.col(BUCKET)).otherwise(SETTLED)))
            # As many tasks as the rows need, so that the number of files does not grow from merge to merge.
            merged = kept.select(*delta.columns).unionByName(delta).coalesce(-(-size_of(stored, keys) // TASK_BYTES))
        merged.write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{folder}")

        def publish() -> None:
            parts = [p for p in (before.parts if before else ()) if p not in old]
            parts += self._written(name, folder)
            self._commit(name, before.schema if before else delta.drop(BUCKET).schema, parts, mark or self.mark(name))

        if commit:
            publish()
        return publish


def micros(load_ts: dt.datetime) -> int:
    """A load time as it stands in folder names."""
    return (load_ts - EPOCH) // dt.timedelta(microseconds=1)


def load_of(time: Column) -> Column:
    """As :func:`micros`, for a column."""
    return F.timestamp_diff("MICROSECOND", ts_literal(EPOCH), time)


def size_of(*sources: DataFrame) -> int:
    """The bytes that Spark expects some rows to have; where it cannot tell, this is a petabyte."""
    sizes = [int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in sources]
    return max(1, min(sum(sizes), 1 << 50))


def buckets_for(*sources: DataFrame) -> int:
    """How many buckets tables made from ``sources`` should have."""
    return -(-size_of(*sources) // BUCKET_BYTES)
