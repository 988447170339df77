"""Star-schema storage on plain Parquet with atomic table switches.

Parquet folders have no transactions, and an overwrite that fails half-way
loses the table. Each write here goes to a new version folder that no reader
sees yet; a one-row-per-table record appended to the ``_commits`` log then
makes it current. The log record is a single small file, so a job that stops
before it leaves the stored tables exactly as they were, and several tables
switched in one record (a full refresh, an emptying of the star) change
together or not at all. Version folders that never got a record are ignored.

A table version can also be an existing Parquet path adopted without copying,
such as landed copies of a star written by an earlier loader.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from pricewell.schema import SPECS

COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("table_name", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("path", StringType(), True),
        StructField("load_id", StringType(), True),
        StructField("committed_at", TimestampType(), False),
        StructField("max_date", DateType(), True),
        StructField("max_id", LongType(), True),
    ]
)


@dataclass(frozen=True)
class Change:
    """One change in a commit: replace a table, append to it, empty it, or publish a view.

    ``max_date`` records the greatest date_key of a fact version and
    ``max_id`` the greatest id of a version, so the high-water mark and the
    next ids are read from the log instead of scanning the tables.
    """

    table: str
    kind: str
    path: str | None
    max_date: _dt.date | None = None
    max_id: int | None = None


class Warehouse:
    """The star tables and their audit tables under one root folder.

    ``views`` builds, by name, the views that can be published. A published
    view is kept in the commit log: ``register_views`` makes it known to the
    session, and every commit renews it, so it always shows the stored rows.
    """

    def __init__(self, spark: SparkSession, root: str, views: dict[str, Callable[[Warehouse], DataFrame]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.views = views or {}
        self._log_cache: list | None = None

    # --- commit log ----------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log_rows(self) -> list:
        """The commit log, read once and then kept up to date by this object's commits.

        One writer per warehouse is assumed (a load or the streaming loader);
        ``refresh`` forgets the kept copy when another writer may have committed.
        """
        if self._log_cache is None:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
                self._log_cache = log.orderBy("seq").collect()
            except Exception as e:
                if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                    self._log_cache = []
                else:
                    raise
        return self._log_cache

    def refresh(self) -> None:
        self._log_cache = None

    def _current(self) -> dict[str, list]:
        """The log records that make up every table now, oldest first."""
        current: dict[str, list] = {}
        for r in self._log_rows():
            if r.kind in ("replace", "empty"):
                current[r.table_name] = []
            if r.kind in ("replace", "append") and r.path:
                current.setdefault(r.table_name, []).append(r)
        return current

    def versions(self) -> dict[str, list[str]]:
        """Current version paths of every table, oldest first."""
        return {table: [r.path for r in records] for table, records in self._current().items()}

    def committed_loads(self) -> set[str]:
        return {r.load_id for r in self._log_rows() if r.load_id}

    def commit(self, changes: list[Change], load_id: str | None = None) -> None:
        """Make the given versions current in one log record."""
        rows = self._log_rows()
        seq = (rows[-1].seq if rows else 0) + 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        record = [(seq, c.table, c.kind, c.path, load_id, now, c.max_date, c.max_id) for c in changes]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        # This object wrote the record, so it extends its copy instead of reading the log again.
        self._log_cache = list(rows) + [Row(**dict(zip(COMMIT_SCHEMA.names, r))) for r in record]
        self.register_views()

    # --- views ---------------------------------------------------------------

    def publish(self, view: str) -> DataFrame:
        """Keep a view in the warehouse and register it; publishing it again changes nothing."""
        if not any(r.kind == "view" and r.table_name == view for r in self._log_rows()):
            self.commit([Change(view, "view", None)])
        else:
            self.register_views()
        return self.spark.table(view)

    def register_views(self) -> None:
        """Make every published view known to the session, over the rows stored now."""
        for view in {r.table_name for r in self._log_rows() if r.kind == "view"} & set(self.views):
            self.views[view](self).createOrReplaceTempView(view)

    # --- tables --------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return table in self.versions()

    def read(self, table: str, carry: tuple[str, ...] = ()) -> DataFrame:
        """The current rows of a table; an absent or emptied table reads as empty.

        ``carry`` names stored columns beyond the declared ones to read too.
        """
        paths = self.versions().get(table, [])
        schema = SPECS[table].schema if table in SPECS else None
        if not paths:
            if schema is None:
                raise KeyError(f"table {table} was never written")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            return reader.parquet(*paths).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *carry)
        return reader.parquet(*paths)

    def read_version(self, table: str, path: str) -> DataFrame:
        """The rows of one version of a star table."""
        return self.spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in SPECS[table].schema.fields])

    def write_version(self, table: str, df: DataFrame) -> str:
        """Write rows to a new, not yet visible version folder and return its path."""
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, tables: dict[str, DataFrame], load_id: str | None = None) -> None:
        """Replace several tables together: write every version, then one commit."""
        changes = [Change(t, "replace", self.write_version(t, df)) for t, df in tables.items()]
        self.commit(changes, load_id)

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        self.commit([Change(table, "append", self.write_version(table, df))], load_id)

    def adopt(self, tables: dict[str, str]) -> None:
        """Make existing Parquet paths the current versions, without copying.

        Their greatest id (and, for facts, greatest day) are computed once
        here and recorded, so later loads never scan them for these.
        """
        changes = []
        for t, p in tables.items():
            spec = SPECS.get(t)
            aggs = []
            if spec is not None and spec.id_column:
                aggs.append(F.max(spec.id_column).cast("long").alias("max_id"))
            if t == "fact_prices":
                aggs.append(F.max("date_key").alias("max_date"))
            r = self.spark.read.parquet(p).agg(*aggs).first().asDict() if aggs else {}
            changes.append(Change(t, "replace", p, r.get("max_date"), r.get("max_id")))
        self.commit(changes)

    def empty(self, tables: list[str]) -> None:
        """Empty several tables in one commit; ids restart because they follow the maximum."""
        self.commit([Change(t, "empty", None) for t in tables])

    # --- scalar reads --------------------------------------------------------

    def _recorded(self, table: str, field: str) -> list:
        """The recorded value of ``field`` for each current version of ``table``."""
        return [r[field] for r in self._current().get(table, [])]

    def high_water_mark(self):
        """Greatest stored fact date_key, or None when no fact is stored.

        Taken from the dates recorded with each current fact version when all
        have one (no scan); a version adopted from elsewhere is scanned.
        """
        if not self.exists("fact_prices"):
            return None
        marks = self._recorded("fact_prices", "max_date")
        if not marks:
            return None
        if all(m is not None for m in marks):
            return max(marks)
        return self.read("fact_prices").agg(F.max("date_key")).first()[0]

    def max_id(self, table: str) -> int:
        """Greatest stored id of a table (0 when empty), from the log when recorded."""
        spec = SPECS[table]
        if spec.id_column is None or not self.exists(table):
            return 0
        ids = self._recorded(table, "max_id")
        if not ids:
            return 0
        if all(i is not None for i in ids):
            return max(ids)
        v = self.read(table).agg(F.max(spec.id_column)).first()[0]
        return int(v) if v is not None else 0


class Mirror(Warehouse):
    """A second store holding copies of the star under upper-cased table names.

    The folder of each copied version is named for the version it was copied
    from. So the mirror knows what it holds, and ``sync`` copies only what is
    missing, whatever happened to the loads or copies before.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict[str, str] | None = None):
        super().__init__(spark, root)
        self.fmt = fmt
        self.options = options or {}

    @staticmethod
    def mirror_name(table: str) -> str:
        return table.upper()

    def _copy(self, table: str, df: DataFrame, source: str) -> str:
        path = f"{self.root}/{self.mirror_name(table)}/{source}-{uuid.uuid4().hex}"
        df.write.format(self.fmt).options(**self.options).mode("errorifexists").save(path)
        return path

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Create or replace the mirror table whole."""
        self.commit([Change(self.mirror_name(table), "replace", self._copy(table, df, "rows"))])

    def read(self, table: str) -> DataFrame:
        """The rows of a mirror table; one that was never copied raises a KeyError."""
        paths = self.versions()[self.mirror_name(table)]
        if not paths:
            return self.spark.createDataFrame([], SPECS[table].schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        return reader.load(paths)

    def sync(self, warehouse: Warehouse, tables: tuple[str, ...]) -> dict[str, int]:
        """Bring mirror tables level with the stored ones; returns the rows copied for each.

        Versions appended since the last copy are appended. A table that was
        replaced or emptied since, or that the mirror lacks, is copied whole.
        All tables switch in one commit.
        """
        changes, copied = [], {}
        for table in tables:
            name = self.mirror_name(table)
            held = self.versions().get(name)
            known = [path.rsplit("/", 1)[1].split("-")[0] for path in held or []]
            stored = [(_fingerprint(r), r.path) for r in warehouse._current().get(table, [])]
            level = held is not None and known == [mark for mark, _ in stored[: len(known)]]
            missing = stored[len(known) :] if level else stored
            copied[table] = 0
            if not level:
                changes.append(Change(name, "empty", None))
            for mark, path in missing:
                target = self._copy(table, warehouse.read_version(table, path), mark)
                copied[table] += self.spark.read.format(self.fmt).options(**self.options).load(target).count()
                changes.append(Change(name, "append", target))
        if changes:
            self.commit(changes)
        return copied


def _fingerprint(record: Row) -> str:
    """A name for one committed version; a path that is committed again counts as a new one."""
    return hashlib.sha256(f"{record.seq}|{record.path}".encode()).hexdigest()[:24]
