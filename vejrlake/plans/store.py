"""The observation store: Parquet tables under one root folder, changed one commit at a time.

Tables under ``root``:

* ``towns``         town rows; ``town_aliases`` names of merged towns with the town that stayed
* ``readings``      one row per reading and town link; ``source`` is ``store`` for the initial
                    history and ``message`` for ingested messages
* ``report_parts``  what each batch adds to the reports: minimum, maximum, cent sum and count of
                    the temperatures of a town, day, status and arrival date. Parts of several batches merge,
                    so reports are refreshed from them and readings aren't read again
* ``rejects``       quarantined records with bytes and reason
* ``withdrawn``     ids of messages taken back, which no later ingest may bring back
* ``batch_counts``  records received per micro-batch
* ``compactions``   files per day before and after each compaction
* ``daily_report_versions`` what the daily report showed from one date to another
* ``daily_report``, ``monthly_avg_by_status``, ``monthly_extremes``

Every write makes new files in a folder of its own. Which files are live is
written down in ``manifest/version=<n>``, one small file for each version, so a
version becomes visible in one step with all tables it changed. A job that
stops halfway leaves the version before it; running it again finds that state.
Files that no version needs any more stay on disk for readers that still use
them; :meth:`ObservationStore.live_files` tells which are needed.

One writer at a time: a second one fails when it publishes the same version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vejrlake import schemas as S
from vejrlake.functions.aggregate import cents_sum
from vejrlake.operators import readings as rd
from vejrlake.operators.joins import small_side
from vejrlake.sources.tables import Tables, conform

BASE_BATCH = -1
# A day's readings are rewritten into files of about this size.
COMPACTED_FILE_BYTES = 256 << 20
# Readings that one task sorts and writes at most.
READINGS_A_TASK = 1_000_000

_BATCH = [T.StructField("batch_id", T.LongType())]

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("temperature_celsius", S.TEMP),
    T.StructField("wind_speed_ms", S.TEMP),
    T.StructField("weather_status", T.StringType()),
    T.StructField("time_imputed", T.BooleanType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    # Whether the town was registered when the reading was stored; a town added later may get the same id.
    T.StructField("of_town", T.BooleanType()),
    T.StructField("recorded_date", T.DateType()),
] + _BATCH)

TOWNS = T.StructType(S.CITY.fields + _BATCH)

TOWN_ALIASES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kept_city_id", T.LongType()),
])

REJECTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("received_date", T.DateType()),
] + _BATCH)

WITHDRAWN = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("recorded_date", T.DateType())])

BATCH_COUNTS = T.StructType([T.StructField("received", T.LongType())] + _BATCH)

REPORT_PARTS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("weather_status", T.StringType()),
    # The date on which the readings arrived; null for the initial history.
    T.StructField("known_from", T.DateType()),
    T.StructField("min_temp", S.TEMP),
    T.StructField("max_temp", S.TEMP),
    T.StructField("sum_cents", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("readings", T.LongType()),
] + _BATCH)

DAILY_REPORT_VERSIONS = T.StructType(S.DAILY_REPORT.fields + [
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])

COMPACTIONS = T.StructType([
    T.StructField("recorded_date", T.DateType()),
    T.StructField("files_before", T.LongType()),
    T.StructField("files_after", T.LongType()),
])


class Layout(NamedTuple):
    """A table's columns, the date column that divides its files (not always stored), and the row order in them."""

    schema: T.StructType
    part: str | None = None
    order: tuple[str, ...] = ()


TABLES = {
    "towns": Layout(TOWNS),
    "town_aliases": Layout(TOWN_ALIASES),
    "readings": Layout(READINGS, "recorded_date", ("city_id", "id")),
    "report_parts": Layout(REPORT_PARTS, "report_month", ("report_date", "city_id")),
    "rejects": Layout(REJECTS, "received_month", ("message_id",)),
    "withdrawn": Layout(WITHDRAWN, "recorded_date", ("message_id",)),
    "batch_counts": Layout(BATCH_COUNTS),
    "compactions": Layout(COMPACTIONS),
    "daily_report": Layout(S.DAILY_REPORT, "report_month", ("report_date", "city_id")),
    "daily_report_versions": Layout(DAILY_REPORT_VERSIONS, "report_month", ("report_date", "city_id")),
    "monthly_avg_by_status": Layout(S.MONTHLY_AVG_BY_STATUS, "report_month", ("weather_status",)),
    "monthly_extremes": Layout(S.MONTHLY_EXTREMES, "report_month"),
}

# Small tables are divided by month; the column that tells it.
_MONTH_OF = {"report_month": "report_date", "received_month": "received_date"}

REPORT_KEYS = {
    "daily_report": ["city_id", "report_date"],
    "monthly_avg_by_status": ["report_month", "weather_status"],
    "monthly_extremes": ["report_month"],
}


class LiveFile(NamedTuple):
    """A data file of the current version; ``batch_id`` is null once it holds rows of several batches."""

    table_name: str
    path: str
    part: dt.date | None
    batch_id: int | None


_MANIFEST = "table_name string, path string, part date, batch_id bigint"


def report_parts(readings: DataFrame, *keys: str) -> DataFrame:
    """Mergeable parts of all reports: temperatures per town, reading date, status (null is one), arrival date and further ``keys``."""
    return readings.groupBy("city_id", F.to_date("recorded_at").alias("report_date"), "weather_status",
                            F.to_date("received_at").alias("known_from"), *keys).agg(
        F.min("temperature_celsius").alias("min_temp"), F.max("temperature_celsius").alias("max_temp"),
        F.coalesce(cents_sum("temperature_celsius"), F.lit(0)).alias("sum_cents"),
        F.count("temperature_celsius").alias("n"), F.count(F.lit(1)).alias("readings"))


def _writers(spark: SparkSession, rows: int) -> int:
    """Tasks that write ``rows`` readings: one for each core at most, unless each would get too many."""
    return max(min(-(-rows // 1_000), spark.sparkContext.defaultParallelism), -(-rows // READINGS_A_TASK))


def _stored_name(path: str) -> str:
    """A file's path below its table: the folder of its write and what follows."""
    return path[path.rindex("/write=") + 1:]


def _part_of(path: str) -> dt.date | None:
    value = path.split("/")[-2].split("=")[1]
    try:
        return dt.date.fromisoformat(value)
    except ValueError:  # a table without parts, or rows without a date
        return None


class ObservationStore:
    """Readers and writers for one store root. Start a new one with :meth:`create`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version: int | None = None
        self._files: tuple[LiveFile, ...] = ()
        self._changing = False

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------------ versions

    def create(self) -> ObservationStore:
        """Write an empty first version unless the store exists already."""
        (self.spark.createDataFrame([], _MANIFEST).coalesce(1).write.mode("ignore")
         .parquet(f"{self.path('manifest')}/version=0"))
        return self

    def reload(self) -> ObservationStore:
        """Take over the newest published version."""
        written = self.spark.read.schema(_MANIFEST).parquet(self.path("manifest")).inputFiles()
        self._version = max((int(_version_of(p)) for p in written), default=0)
        rows = self.spark.read.schema(_MANIFEST).parquet(f"{self.path('manifest')}/version={self._version}").collect()
        self._files = tuple(LiveFile(*r) for r in rows)
        return self

    def live_files(self, table: str | None = None) -> list[LiveFile]:
        """The files that make up the current version."""
        if self._version is None:
            self.reload()
        return [f for f in self._files if table in (None, f.table_name)]

    @contextmanager
    def transaction(self) -> Iterator[ObservationStore]:
        """All changes made inside are published as one version, or none of them if an error ends the block.

        Reads inside see the changes made so far. A transaction inside another
        one is part of it; a write outside any is one of its own.
        """
        if self._changing:
            yield self
            return
        self.live_files()
        before, self._changing = self._files, True
        try:
            yield self
            if self._files != before:
                self._publish()
        except BaseException:
            self._files = before
            raise
        finally:
            self._changing = False

    def _publish(self) -> None:
        version = self._version + 1
        (self.spark.createDataFrame(list(self._files), _MANIFEST).coalesce(1)
         .write.mode("error").parquet(f"{self.path('manifest')}/version={version}"))
        self._version = version

    # ------------------------------------------------------------------ files

    def stage(self, rows: DataFrame) -> DataFrame:
        """``rows`` written beside the tables and read back, for steps that use them several times."""
        path = f"{self.path('staging')}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _written(self, table: str, rows: DataFrame, batch_id: int | None, tasks: int | None = None) -> tuple[DataFrame, list[LiveFile]]:
        """``rows`` as stored in new files.

        Rows of one part go to one task, and adaptive execution splits a very
        large part. With ``tasks``, that many take even shares of the rows in
        their stored order; 0 leaves them where the caller put them.
        """
        layout = TABLES[table]
        out = conform(rows, layout.schema)
        if layout.part in _MONTH_OF:
            out = out.withColumn(layout.part, F.trunc(_MONTH_OF[layout.part], "month")) if layout.part not in out.columns else out
        folder = f"{self.path(table)}/write={uuid.uuid4().hex}"
        if layout.part:
            order = [layout.part, *layout.order]
            if tasks is None:
                out = out.hint("rebalance", F.col(layout.part))
            elif tasks:
                out = out.repartitionByRange(tasks, *order)
            out.sortWithinPartitions(*order).write.partitionBy(layout.part).parquet(folder)
        else:
            out.hint("rebalance").write.parquet(folder)
        stored = self.spark.read.schema(out.schema).option("basePath", self.path(table)).parquet(folder)
        files = [LiveFile(table, _stored_name(p), _part_of(p) if layout.part else None, batch_id) for p in stored.inputFiles()]
        return conform(stored, layout.schema), files

    def _frame(self, table: str, files: Iterable[LiveFile]) -> DataFrame:
        schema = TABLES[table].schema
        paths = [f"{self.path(table)}/{f.path}" for f in files]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths), schema)

    def read(self, table: str, parts: Iterable[dt.date] | None = None, batch_id: int | None = None) -> DataFrame:
        """A table as of now, or only the files of some dates (months for report tables) or of one batch."""
        wanted = None if parts is None else set(parts)
        live = [f for f in self.live_files(table)
                if (wanted is None or f.part in wanted) and (batch_id is None or f.batch_id in (batch_id, None))]
        rows = self._frame(table, live)
        return rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)

    def append(self, table: str, rows: DataFrame, batch_id: int | None = None, tasks: int | None = None) -> DataFrame:
        """Add rows to a table; returns them as stored."""
        if batch_id is not None:
            rows = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        with self.transaction():
            stored, new = self._written(table, rows, batch_id, tasks)
            self._files += tuple(new)
        return stored

    def swap(self, table: str, old: Iterable[LiveFile], rows: DataFrame, tasks: int | None = None) -> list[LiveFile]:
        """Put files with ``rows`` in the place of ``old`` ones."""
        gone = set(old)
        with self.transaction():
            _, new = self._written(table, rows, None, tasks)
            self._files = tuple(f for f in self._files if f not in gone) + tuple(new)
        return new

    def rewrite(self, table: str, affected: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]) -> int:
        """Apply ``change`` to the files that hold an ``affected`` row; all others stay.

        ``affected`` selects rows of the table it is given. One path for each
        file found reaches the driver. Returns their number.
        """
        if not self.live_files(table):
            return 0
        located = self.read(table).withColumn("_file", F.col("_metadata.file_path"))
        names = {_stored_name(r[0]) for r in affected(located).select("_file").distinct().collect()}
        hit = [f for f in self.live_files(table) if f.path in names]
        if hit:
            self.swap(table, hit, change(self._frame(table, hit)))
        return len(hit)

    # ------------------------------------------------------------------ initial load

    def load_history(self, tables: Tables, with_readings: bool = True, with_reports: bool = True) -> ObservationStore:
        """Load stored towns and (optionally) links with readings and report tables as the initial state.

        Every link whose reading exists becomes a reading row (a repeated link
        twice), town ids kept even when the town is gone.
        """
        with self.transaction():
            self.append("towns", tables.city, BASE_BATCH)
            if with_readings:
                known = tables.city.select(F.col("id").alias("city_id"), F.lit(True).alias("_known")).distinct()
                linked = rd.linked_readings(tables.weather, tables.weather_data).join(small_side(known), "city_id", "left")
                self.add_readings(linked.withColumns({"of_town": F.coalesce("_known", F.lit(False)), "time_imputed": F.lit(False)}),
                                  BASE_BATCH, "store", expected=tables.weather.count())
            if with_reports:
                for name, keys in REPORT_KEYS.items():
                    self.append(name, conform(getattr(tables, name), TABLES[name].schema).dropDuplicates(keys))
        return self

    # ------------------------------------------------------------------ views

    def towns(self) -> DataFrame:
        """The town table: every stored and registered town."""
        return self.read("towns").drop("batch_id")

    def town_names(self) -> DataFrame:
        """``id`` by ``name``, with the names of merged towns, so that messages under these reach the town that stayed."""
        aliases = self.read("town_aliases").select(F.col("kept_city_id").alias("id"), "name")
        return self.towns().select("id", "name").unionByName(aliases)

    def readings(self) -> DataFrame:
        """Every reading row of the store (initial history and ingested messages)."""
        return self.read("readings")

    def town_readings(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Readings of registered towns, of some dates or all: what reports count."""
        return self.read("readings", dates).where("of_town")

    def message_readings(self) -> DataFrame:
        return self.readings().where("source = 'message'")

    def report(self, name: str) -> DataFrame:
        return self.read(name)

    # ------------------------------------------------------------------ writes

    def add_readings(self, rows: DataFrame, batch_id: int, source: str = "message", expected: int | None = None) -> DataFrame:
        """Append readings together with the parts they add to the reports.

        With the number of rows ``expected``, readings of many dates are
        written by several tasks even if they are few.
        """
        rows = rows.withColumns({"source": F.lit(source), "recorded_date": F.to_date("recorded_at")})
        if "of_town" not in rows.columns:
            rows = rows.withColumn("of_town", F.lit(True))
        with self.transaction():
            added = self.append("readings", rows, batch_id, expected and _writers(self.spark, expected))
            self.append("report_parts", report_parts(added.where("of_town")), batch_id)
        return added

    def write_readings(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's message readings."""
        return self.add_readings(rows, batch_id)

    def upsert(self, name: str, new_rows: DataFrame) -> bool:
        """Insert or replace report rows by key; keys absent from ``new_rows`` survive.

        Only months holding a new row are read, merged and rewritten. Returns
        False (and changes nothing) when ``new_rows`` is empty.
        """
        with self.transaction():
            before = self._files
            new = self.append(name, new_rows)
            months = {f.part for f in self._files[len(before):]}
            old = [f for f in before if f.table_name == name and f.part in months]
            if old:
                keys = REPORT_KEYS[name]
                kept = self._frame(name, old).join(new.select(*keys), keys, "left_anti")
                self.swap(name, [*old, *self._files[len(before):]], kept.unionByName(new))
        return bool(months)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Exchange all rows of a table."""
        self.swap(name, self.live_files(name), rows)

    # ------------------------------------------------------------------ compaction

    def compact(self, today: dt.date, file_bytes: int = COMPACTED_FILE_BYTES) -> DataFrame:
        """Rewrite the readings of days before ``today`` into as few files of about ``file_bytes`` as hold them.

        Days that have no more files than that already, and later days, keep
        theirs. The rows don't change, so neither do reports. Returns
        ``recorded_date, files_before, files_after`` of the days rewritten,
        which is also kept in the table ``compactions``.
        """
        by_day: dict[dt.date, list[LiveFile]] = {}
        for f in self.live_files("readings"):
            if f.part is not None and f.part < today:
                by_day.setdefault(f.part, []).append(f)
        several = [f for files in by_day.values() if len(files) > 1 for f in files]
        sizes = (self._frame("readings", several).select("recorded_date", F.col("_metadata.file_path"), F.col("_metadata.file_size"))
                 .distinct().groupBy("recorded_date").agg(F.sum("file_size")).collect()) if several else []
        wanted = {day: -(-size // file_bytes) for day, size in sizes if -(-size // file_bytes) < len(by_day[day])}
        if not wanted:
            return self.spark.createDataFrame([], COMPACTIONS)
        old = [f for day in wanted for f in by_day[day]]
        rows = self._frame("readings", old)
        large = [F.when(F.col("recorded_date") == day, F.pmod(F.hash("city_id", "id"), F.lit(n))) for day, n in wanted.items() if n > 1]
        slot = F.coalesce(*large, F.lit(0)) if large else F.lit(0)
        with self.transaction():
            new = self.swap("readings", old, rows.repartition(F.col("recorded_date"), slot), tasks=0)
            after = {day: sum(f.part == day for f in new) for day in wanted}
            return self.append("compactions", self.spark.createDataFrame(
                [(day, len(by_day[day]), after[day]) for day in sorted(wanted)], COMPACTIONS))


def _version_of(path: str) -> str:
    return path.split("/")[-2].split("=")[1]
