"""Parquet table store for the master and warehouse tables.

A load writes its tables into folders of their own, checks them there, and
publishes all of them at once by adding one small file to the list of loads.
Until then readers see the tables as they were, so a load that fails, or is
stopped, changes nothing.

Every stored row carries ``load_date``, the day whose load gives the row. A
load covers all days from its first one on: the rows it wrote replace those
that earlier loads wrote for these days, also where a day now has none. Days
that arrive late are therefore loaded together with all later ones, and only
the rows of the days before are kept. One load at a time may write a store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from marketlake.session import checkpoint_root

STORE_CONF = "spark.marketlake.store"
LOAD_DATE = "load_date"

LOADS = "number long, load_id string, first_day date, last_day date, tables array<string>, master_load string"
DAYS_SCHEMA = StructType([StructField(LOAD_DATE, DateType(), True)])
# What each day of each table holds; ids continue from here.
ROWS_BY_DAY = StructType([
    StructField("table_name", StringType(), True),
    StructField("n_rows", LongType(), True),
    StructField("first_id", LongType(), True),
    StructField("last_id", LongType(), True),
    StructField(LOAD_DATE, DateType(), True),
])

# Tables of the master-data refresh; a warehouse store may read them from
# another store.
MASTER_DATA = {"regions", "exchanges", "industries", "sicindustries", "companies", "_quarantine_master"}

_registry: dict[tuple[str, str], "Store"] = {}
_registry_lock = threading.Lock()


@dataclass(frozen=True)
class Published:
    """A load that readers see: its days and the tables it wrote."""

    number: int
    load_id: str
    first_day: dt.date
    last_day: dt.date
    tables: tuple[str, ...]
    master_load: str | None


class Store:
    """A folder of Parquet tables written by loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.master: Store | None = None
        self.seen_inputs: dict[tuple[str, ...], list[tuple]] = {}
        self._published: list[Published] | None = None

    @classmethod
    def create(cls, spark: SparkSession, name: str = "store") -> "Store":
        """A new, empty store in the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/marketlake-{name}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Store":
        """The store this application loads ``source_dir`` into.

        Jobs that report on the loaded warehouse share one store per input
        folder within an application, the way reports share a warehouse. The
        setting ``spark.marketlake.store`` names a folder that outlives the
        application; each input folder has its own store in it, and the next
        application loads only new days.
        """
        source = source_dir.rstrip("/")
        key = (spark.sparkContext.applicationId, source)
        with _registry_lock:
            store = _registry.get(key)
            if store is None:
                kept = spark.conf.get(STORE_CONF, None)
                name = hashlib.sha256(source.encode()).hexdigest()[:16]
                store = cls(spark, f"{kept.rstrip('/')}/{name}") if kept else cls.create(spark, "warehouse")
                _registry[key] = store
            return store

    def with_master_of(self, other: "Store") -> "Store":
        """This store, reading its master tables from ``other``."""
        self.master = other
        return self

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -------------------------------------------------------------- reading

    def published(self) -> list[Published]:
        """The published loads, oldest first."""
        if self._published is None:
            rows = read_or_empty(self.spark, self.path("_loads"), LOADS).orderBy("number").collect()
            self._published = [Published(*row[:4], tuple(row["tables"]), row["master_load"]) for row in rows]
        return self._published

    def refresh(self) -> None:
        """Look for loads that other applications published."""
        self._published = None

    def read(
        self, table: str, schema: StructType, since: dt.date | None = None, before: dt.date | None = None
    ) -> DataFrame:
        """The stored rows of ``table``, or only those of days from ``since``
        on and before ``before``; no rows where nothing was stored. Only the
        folders of loads with such days are read."""
        if self.master is not None and table in MASTER_DATA:
            return self.master.read(table, schema, since, before)
        whole, parts, until = [], [], before
        for load in reversed(self.published()):
            if table not in load.tables:
                continue
            if since is None or load.last_day >= since:
                if until is None or load.last_day < until:
                    whole.append(self._folder(table, load.load_id))
                elif load.first_day < until:
                    rows = self._scan(schema, self._folder(table, load.load_id))
                    parts.append(rows.where(F.col(LOAD_DATE) < F.lit(until)))
            until = load.first_day if until is None else min(until, load.first_day)
        if whole:
            parts.append(self._scan(schema, *whole))
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = reduce(DataFrame.unionByName, parts)
        return rows if since is None else rows.where(F.col(LOAD_DATE) >= F.lit(since))

    def _folder(self, table: str, load_id: str) -> str:
        return f"{self.path(table)}/{load_id}"

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())

    # -------------------------------------------------------------- loading

    def loaded_days(self, job: str) -> DataFrame:
        """Days that ``job`` has loaded."""
        return self.read(f"_days_{job}", DAYS_SCHEMA)

    def pending_range(self, job: str, days: DataFrame, through: dt.date | None = None) -> tuple:
        """First and last day that ``job`` has to load, or (None, None).

        ``days`` (one column, ``load_date``) are the landed days. When a day
        arrives after later ones were loaded, these are loaded again, so ids
        and first-wins rules come out as in date order. So are the days that
        were loaded from master tables which have changed since.
        """
        landed = days if through is None else days.where(F.col(LOAD_DATE) <= F.lit(through))
        loaded = self.loaded_days(job)
        start, end = landed.join(loaded, LOAD_DATE, "left_anti").agg(F.min(LOAD_DATE), F.max(LOAD_DATE)).first()
        changed = self._master_changed_from(job)
        if changed is not None:
            again = loaded.where(F.col(LOAD_DATE) >= F.lit(changed)).agg(F.min(LOAD_DATE)).first()[0]
            start = min(filter(None, (start, again)), default=None)
        if start is None:
            return None, None
        later = loaded.where(F.col(LOAD_DATE) >= F.lit(start))
        gone = later.join(days, LOAD_DATE, "left_anti").agg(F.min(LOAD_DATE)).first()[0]
        if gone is not None:
            raise ValueError(f"days from {start} on must be loaded again, and {gone} is no longer landed")
        return start, max(filter(None, (end, later.agg(F.max(LOAD_DATE)).first()[0])))

    def _master_loads(self) -> list[Published]:
        return [load for load in (self.master or self).published() if "companies" in load.tables]

    def _master_changed_from(self, job: str) -> dt.date | None:
        """First day of the master loads published since ``job`` last loaded."""
        based = [load.master_load for load in self.published() if f"_days_{job}" in load.tables][-1:]
        if based in ([], [None]):
            return None
        master = self._master_loads()
        known = next((load.number for load in master if load.load_id == based[0]), -1)
        return min((load.first_day for load in master if load.number > known), default=None)

    def begin(self, job: str, first_day: dt.date, last_day: dt.date) -> "Load":
        """Start a load of ``job`` over the days from ``first_day`` on."""
        return Load(self, job, first_day, last_day)

    def replace(self, df: DataFrame, table: str, schema: StructType) -> DataFrame:
        """Store ``df`` in place of all rows of ``table`` and read it back."""
        load = self.begin(table, dt.date.min, dt.date.max)
        load.write(df, table, schema)
        load.publish()
        return self.read(table, schema)


class Load:
    """The tables of one load, which only this load sees until published."""

    def __init__(self, store: Store, job: str, first_day: dt.date, last_day: dt.date):
        self.store = store
        self.job = job
        self.first_day = first_day
        self.last_day = last_day
        self.load_id = uuid.uuid4().hex
        self.written: dict[str, StructType] = {}

    def before(self, table: str, schema: StructType) -> DataFrame:
        """Rows of the days before this load."""
        return self.store.read(table, schema, before=self.first_day)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """The table as it will be once this load is published."""
        if table not in self.written:
            return self.store.read(table, schema)
        return self.before(table, schema).unionByName(self.store._scan(schema, self.store._folder(table, self.load_id)))

    def write(self, df: DataFrame, table: str, schema: StructType, by_day: bool = False) -> None:
        """Write this load's rows of ``table``.

        Large tables (``by_day``) are sorted by day and id over all files, so
        a filter on the day skips most of them by their statistics; a busy day
        is spread over several tasks. Small tables are written as they come.
        """
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if by_day:
            keys = [LOAD_DATE, schema.fieldNames()[0]]
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        out.write.parquet(self.store._folder(table, self.load_id))
        self.written[table] = schema

    def next_id(self, table: str) -> int:
        """The id after the last one stored for the days before this load."""
        counts = self.before(f"_rows_{self.job}", ROWS_BY_DAY).where(F.col("table_name") == table)
        return (counts.agg(F.max("last_id")).first()[0] or 0) + 1

    def count_rows(self, tables: dict[str, StructType], runs: dict[str, StructType] | None = None) -> DataFrame:
        """Store and return what each day of ``tables``, whose first column
        is the id, holds in this load. Tables in ``runs`` have further rows
        that stand for ``n_links`` rows each."""
        parts = []
        for name, schema in tables.items():
            key = F.col(schema.fieldNames()[0]).cast("long").alias("id")
            rows = self.store._scan(schema, self.store._folder(name, self.load_id)).select(LOAD_DATE, key, F.lit(1).alias("n"))
            if runs and name in runs:
                more = self.store._scan(runs[name], self.store._folder(runs_of(name), self.load_id))
                rows = rows.union(more.select(LOAD_DATE, key, "n_links"))
            parts.append(rows.groupBy(LOAD_DATE).agg(
                F.sum("n").alias("n_rows"), F.min("id").alias("first_id"), F.max(F.col("id") + F.col("n") - 1).alias("last_id")
            ).withColumn("table_name", F.lit(name)))
        name = f"_rows_{self.job}"
        self.write(reduce(DataFrame.unionByName, parts).coalesce(1), name, ROWS_BY_DAY)
        return self.store._scan(ROWS_BY_DAY, self.store._folder(name, self.load_id))

    def publish(self, days: DataFrame | None = None) -> None:
        """Let readers see the load. ``days`` (one column of dates) are
        recorded as loaded."""
        store = self.store
        if days is not None:
            days = days.select(F.col(days.columns[0]).alias(LOAD_DATE)).distinct()
            self.write(days.coalesce(1), f"_days_{self.job}", DAYS_SCHEMA)
        store.refresh()
        number = max((load.number for load in store.published()), default=0) + 1
        master = [load.load_id for load in store._master_loads()][-1:] or [None]
        row = (number, self.load_id, self.first_day, self.last_day, list(self.written), master[0])
        store.spark.createDataFrame([row], LOADS).coalesce(1).write.mode("append").parquet(store.path("_loads"))
        store.refresh()


def runs_of(table: str) -> str:
    """Name of the stored table that holds the runs of ``table``."""
    return f"_runs_{table}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet folder at ``path``, or no rows where there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
