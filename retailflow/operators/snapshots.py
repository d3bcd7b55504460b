"""Versioned Parquet tables: each change is written as a new snapshot.

Plain Parquet has no row-level updates, so a table that changes is kept as a
series of immutable snapshots ``<root>/version=<n>/``.  A snapshot becomes
visible only after its data job has committed and a row for it has been
appended to the small commit log ``<root>/_commits/`` (hidden from Parquet
partition discovery by its leading underscore).  Readers resolve the
current version from the log, so a half-written snapshot is never read.

This assumes one writer per table.  Every change rewrites the table, which
is the price of immutable files; jobs that merge keep that rewrite to one
shuffle by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import path_exists

COUNTS = ("num_rows", "rows_added", "rows_removed", "rows_changed")
LOG_SCHEMA = ", ".join(
    ["version int, operation string, committed_at timestamp, location string", *[f"{name} bigint" for name in COUNTS]]
)


class SnapshotTable:
    """A table stored as numbered Parquet snapshots under ``root``.

    With an ``audit_key`` every commit counts its rows and compares them with
    the version before, see :func:`diff_counts`, and stores the numbers in the
    log.  So each pair of versions is compared once, however often the history
    is read.
    """

    def __init__(self, spark: SparkSession, root: str, audit_key: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit_key = audit_key
        self._latest: int | None = None
        self._shared: dict[int, str] = {}

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _stored_log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def log(self) -> DataFrame:
        """The commit log: one row per version (version, operation, committed_at, location)."""
        stored = self._stored_log()
        return stored if stored is not None else self.spark.createDataFrame([], LOG_SCHEMA)

    def latest_version(self) -> int | None:
        """The newest committed version; cached after this writer's first look."""
        if self._latest is None:
            stored = self._stored_log()
            if stored is None:
                return None
            row = stored.agg(F.max("version").alias("v")).first()
            self._latest = None if row is None else row["v"]
        return self._latest

    def exists(self) -> bool:
        return self.latest_version() is not None

    def location(self, version: int | None = None) -> str:
        """The folder holding a version's files (its own, or a shared one)."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"table at {self.root} has no committed version")
        if version in self._shared:
            return self._shared[version]
        row = self.log().filter(F.col("version") == version).select("location").first()
        if row is not None and row["location"]:
            self._shared[version] = row["location"]
            return row["location"]
        return self.version_path(version)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of one version, the latest by default."""
        return self.spark.read.parquet(self.location(version))

    def commit(self, df: DataFrame, operation: str) -> int:
        """Write ``df`` as the next version and record it; returns the version."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        return self._record(version, operation, None)

    def commit_shared(self, other: "SnapshotTable", operation: str) -> int:
        """Record ``other``'s current files as this table's next version, copying nothing.

        Snapshot folders are never rewritten, so sharing one is safe.
        """
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        return self._record(version, operation, other.location())

    def _record(self, version: int, operation: str, location: str | None) -> int:
        counts = self._counts(version, location) if self.audit_key else {}
        # Built from literals on the JVM side: no Python-to-JVM data transfer.
        entry = self.spark.range(1).select(
            F.lit(version).cast("int").alias("version"),
            F.lit(operation).alias("operation"),
            F.current_timestamp().alias("committed_at"),
            F.lit(location).cast("string").alias("location"),
            *[F.lit(counts.get(name)).cast("bigint").alias(name) for name in COUNTS],
        )
        entry.write.mode("append").parquet(self.log_path)
        self._latest = version
        self._shared[version] = location or self.version_path(version)
        return version

    def _counts(self, version: int, location: str | None) -> dict[str, int]:
        rows = self.spark.read.parquet(location or self.version_path(version))
        change = diff_counts(rows, self.read(version - 1), self.audit_key) if version else dict.fromkeys(COUNTS, 0)
        return change | {"num_rows": rows.count()}

    def restore(self, version: int) -> int:
        """Make ``version`` current again by committing its rows as a new version."""
        return self.commit(self.read(version), f"restore {version}")

    def pin(self, view_name: str, version: int | None = None) -> str:
        """A view over one stored version: a read-only pin that copies no data.

        Later commits write new folders, so the pinned folder never changes.
        """
        if version is None:
            version = self.latest_version()
        path = self.location(version).replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{path}`")
        return view_name

    def history(self) -> DataFrame:
        """One row per version: its operation, its rows and how they differ from the version before.

        The numbers are those that :meth:`commit` stored; they are null in a
        table without an ``audit_key``.
        """
        return self.log().select("version", "operation", *COUNTS)


class ChangeTable(SnapshotTable):
    """A keyed table that a load changes by adding rows, not by a rewrite.

    Each version holds only what its load brought, reduced to the rows its
    keys should have from then on.  ``settle`` turns all versions' rows, told
    apart by the column ``version``, into the table's rows when it is read, and
    must give the same result if some were settled before.  After
    ``max_changes`` loads the settled rows are written as a new base, so reads
    stay cheap and each row is rewritten once in that many loads.

    ``loads_settled`` says that ``settle`` would leave the rows of any one
    load as they are.  Then a version that stands alone is read as stored.
    """

    def __init__(
        self, spark: SparkSession, root: str, settle: Callable[[DataFrame], DataFrame], max_changes: int = 16,
        loads_settled: bool = False,
    ):
        super().__init__(spark, root)
        self.settle = settle
        self.max_changes = max_changes
        self.loads_settled = loads_settled

    def _base(self, last: int) -> int:
        """The version that reads up to ``last`` start from: the newest rewritten one by then, or the first."""
        if last < self.max_changes:
            return 0
        return self.log().filter(f"operation = 'base' and version <= {last}").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of one version, the latest by default."""
        last = self.latest_version() if version is None else version
        if last is None:
            raise FileNotFoundError(f"table at {self.root} has no committed version")
        parts = [self.version_path(v) for v in range(self._base(last), last + 1)]
        rows = self.spark.read.option("basePath", self.root).parquet(*parts)
        alone = self.loads_settled and len(parts) == 1
        return (rows if alone else self.settle(rows)).drop("version")

    def change(self, rows: DataFrame) -> None:
        """Add one load's rows; rewrite the table if that many loads have gathered."""
        version = self.commit(rows, "change")
        if version - self._base(version) >= self.max_changes:
            self.commit(self.read(), "base")


def diff_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every distinct row whose number of copies differs, with both numbers and the kind of change.

    ``change`` is ``added`` or ``removed`` if the row's key value occurs in one
    version only, otherwise ``changed``.  Nulls equal nulls, in keys too.
    """
    sides = [
        rows.select(*old.columns, F.lit(a).alias("old"), F.lit(b).alias("new")) for rows, a, b in ((old, 1, 0), (new, 0, 1))
    ]
    copies = sides[0].unionByName(sides[1]).groupBy(*old.columns).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
    keys = copies.groupBy(F.col(key).alias("__key")).agg(F.sum("old_copies").alias("__old"), F.sum("new_copies").alias("__new"))
    differing = copies.filter("old_copies <> new_copies").join(keys, F.col(key).eqNullSafe(F.col("__key")))
    change = F.when(F.col("__old") == 0, "added").when(F.col("__new") == 0, "removed").otherwise("changed")
    return differing.select(change.alias("change"), *old.columns, "old_copies", "new_copies")


def diff_counts(new: DataFrame, old: DataFrame, key: str | None = None) -> dict[str, int]:
    """Counts of distinct rows added, removed and keys changed between two versions.

    One distributed job: both sides are tagged, the distinct rows that appear
    on one side only are kept, and the per-key classification is an
    aggregate, so nothing but three numbers reaches the driver.
    """
    cols = new.columns
    tagged = new.select(*cols).distinct().withColumn("__side", F.lit(1)).unionByName(
        old.select(*cols).distinct().withColumn("__side", F.lit(2))
    )
    only = tagged.groupBy(*cols).agg(F.sum("__side").alias("__sides")).filter(F.col("__sides") != 3)
    if key is None:
        row = only.agg(
            F.count_if(F.col("__sides") == 1).alias("a"), F.count_if(F.col("__sides") == 2).alias("r")
        ).first()
        return {"rows_added": row["a"], "rows_removed": row["r"], "rows_changed": 0}
    per_key = only.groupBy(key).agg(
        F.count_if(F.col("__sides") == 1).alias("a"), F.count_if(F.col("__sides") == 2).alias("r")
    )
    row = per_key.agg(
        F.count_if((F.col("a") > 0) & (F.col("r") > 0)).alias("changed"),
        F.sum(F.when((F.col("a") == 0) | (F.col("r") == 0), F.col("a")).otherwise(0)).alias("added"),
        F.sum(F.when((F.col("a") == 0) | (F.col("r") == 0), F.col("r")).otherwise(0)).alias("removed"),
    ).first()
    return {
        "rows_added": int(row["added"] or 0),
        "rows_removed": int(row["removed"] or 0),
        "rows_changed": int(row["changed"] or 0),
    }
