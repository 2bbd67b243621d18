"""Tables of one warehouse: a catalog database at a shared location.

State is stored as Parquet catalog tables.  The transaction state is
partitioned by its UTC event day, so a delivery rewrites only the days it
touches and days left empty are dropped.  Keyed tables of the upsert track are
hash-bucketed by key, so grouping or joining on the key needs no shuffle.

A rewrite puts the new contents of the touched partitions beside the old files
and then points the catalog at them.  Reading and overwriting the same files in
one query is therefore never needed, each partition changes at once, and a run
interrupted in between is finished by the next one (see
`Warehouse.replace_partitions`).  Replaced files stay until they are cleaned up.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


# Tables are written more often than read, so small files are worth some time.
COMPRESSION = "zstd"

# How folders and partition lists name the partition of rows without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition(column: str, value: str) -> str:
    return f"PARTITION ({column} = {'null' if value == _NO_VALUE else repr(value)})"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"bad identifier {name!r}")
    return name


class Warehouse:
    """A catalog database whose tables live under `location`.  Its name follows
    from the location unless given, so a later run finds the same tables."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = _check_name(database or f"lake_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"{self.database}.{_check_name(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def save(self, df: DataFrame, table: str, partition_by: Sequence[str] = (),
             bucket_by: Sequence[str] = (), buckets: int = 0, mode: str = "overwrite",
             folder: str | None = None, laid_out: bool = False) -> DataFrame:
        """Create or replace a table with the rows of df, in `folder` if given; such
        files stay when the table is replaced.

        Rows of a partitioned table are rebalanced on the partition columns
        first: adaptive execution then writes few files per partition when
        they are small and splits a partition that holds an outsized share of
        the rows, instead of one task per partition value.  With `laid_out`, each
        task writes the rows that it has: no shuffle, but a file for each partition
        and task."""
        if partition_by and not laid_out:
            df = df.hint("rebalance", *partition_by)
        if bucket_by:  # one file for each bucket
            df = df.repartition(buckets, *bucket_by)
        w = df.write.format("parquet").mode(mode).option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if bucket_by:
            w = w.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
        if folder:
            w = w.option("path", folder)
        try:
            w.saveAsTable(self.name(table))
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # A run that was cut short left files without a table; the new ones go beside them.
            w.option("path", f"{self.location}/{table}-{uuid.uuid4().hex[:12]}").saveAsTable(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table; a bucketed one gets one file for each bucket."""
        described = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}").collect()}
        if "Num Buckets" in described:
            df = df.repartition(int(described["Num Buckets"]), *re.findall(r"`([^`]+)`", described["Bucket Columns"]))
        df.write.format("parquet").mode("append").insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def partition_values(self, table: str, column: str) -> list:
        """Values of a partition column that hold files (from the file index,
        not from the data)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        out = []
        for r in rows:
            for part in r[0].split("/"):
                k, _, v = part.partition("=")
                if k == column:
                    out.append(v)
        return out

    def _properties(self, table: str) -> dict[str, str]:
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}

    def note(self, table: str, key: str) -> str | None:
        """What was noted on a table under `key`; None if nothing was, or there
        is no such table."""
        return self._properties(table).get(key) if self.exists(table) else None

    def set_notes(self, table: str, **notes: str) -> None:
        """Note values on a table, all in one step."""
        pairs = ", ".join(f"'{_check_name(key)}'='{value}'" for key, value in notes.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({pairs})")

    def recover(self, table: str) -> bool:
        """Finish a rewrite that an earlier run left half done.  Returns True
        when there was one."""
        if self._finish_table(table):
            return True
        pending = self.note(table, "pending_parts")
        if pending is None:
            return False
        self._publish(table, **json.loads(pending))
        return True

    def _publish(self, table: str, folder: str, column: str, written: list[str], emptied: list[str]) -> None:
        """Point the written partitions at their new files and drop the emptied
        ones.  Doing so twice changes nothing."""
        name, stored = self.name(table), set(self.partition_values(table, column))
        for value in written:
            part, place = _partition(column, value), f"'{folder}/{column}={value}'"
            self.spark.sql(f"ALTER TABLE {name} {part} SET LOCATION {place}" if value in stored
                           else f"ALTER TABLE {name} ADD {part} LOCATION {place}")
        for value in stored.intersection(emptied):
            # Dropping a partition deletes what it points at, so it points at nothing first.
            self.spark.sql(f"ALTER TABLE {name} {_partition(column, value)} SET LOCATION '{folder}/{column}={value}'")
            self.spark.sql(f"ALTER TABLE {name} DROP {_partition(column, value)}")
        self.spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('pending_parts')")
        self.spark.catalog.refreshTable(name)

    def parts_folder(self, table: str) -> str:
        """A new folder for files that partitions of `table` will point at."""
        return f"{self.location}/{table}__parts/{uuid.uuid4().hex[:12]}"

    def replace_partitions(self, table: str, new_rows: DataFrame, column: str, days: Iterable,
                           laid_out: bool = False, folder: str | None = None, **notes: str) -> list[str]:
        """Make the listed partitions of `table` hold exactly `new_rows`.

        Partitions with rows in new_rows are replaced (whether listed or not);
        listed partitions without rows are dropped; all other partitions keep
        their files.  The rows are written once, into a folder of their own
        beside the table; then the catalog is told where each partition lies
        now.  That step is noted on the table first, so `recover` can finish it;
        `notes` are set together with it, so they hold exactly if the rows do.
        `laid_out` tells that few tasks hold rows of one partition already.  A
        `folder` from `parts_folder` may hold rows of the partitions already, in
        folders named after them; `new_rows` are added to these.
        Returns the partitions replaced or dropped."""
        self.recover(table)
        folder = folder or self.parts_folder(table)
        columns = self.table(table).schema
        new_rows = new_rows.select(*columns.names)
        ((new_rows if laid_out else new_rows.hint("rebalance", column))
         .write.mode("append").partitionBy(column).option("compression", COMPRESSION).parquet(folder))
        files = self.spark.read.schema(columns).parquet(folder).inputFiles()
        written = sorted({found[1] for f in files if (found := re.search(rf"/{column}=([^/]+)/", f))})
        emptied = sorted({str(d) for d in days}.difference(written))
        pending = {"folder": folder, "column": column, "written": written, "emptied": emptied}
        self.set_notes(table, pending_parts=json.dumps(pending), **notes)
        self._publish(table, **pending)
        return sorted([*written, *emptied])

    def replace_table(self, table: str, new_rows: DataFrame, **layout) -> None:
        """Replace a whole (small, unpartitioned or bucketed) table through a
        staging table, so the target is never read and written in one query.
        The staged copy is marked pending until the target is written, so
        `recover` can finish a replacement that was cut short."""
        staging = f"{table}__staged"
        self.save(new_rows, staging, **layout)
        self.spark.sql(f"ALTER TABLE {self.name(staging)} SET TBLPROPERTIES ('pending_table'='{json.dumps(layout)}')")
        self._finish_table(table)

    def _finish_table(self, table: str) -> bool:
        """Write the target from a pending staged copy, if there is one."""
        staging = f"{table}__staged"
        if not self.exists(staging):
            return False
        layout = self._properties(staging).get("pending_table")
        if layout is None:
            return False
        self.save(self.table(staging), table, **json.loads(layout))
        self.spark.sql(f"ALTER TABLE {self.name(staging)} UNSET TBLPROPERTIES IF EXISTS ('pending_table')")
        return True


def days_of(df: DataFrame, column: str) -> list:
    """Distinct values of a day column, collected: bounded by the number of
    calendar days in the data, not by its rows."""
    return [r[0] for r in df.select(column).distinct().where(F.col(column).isNotNull()).collect()]


def layers(spark: SparkSession, root: str, names: Sequence[str] = ("ods", "dm"),
           prefix: str = "") -> dict[str, Warehouse]:
    """One database per layer under `root` (keyed state in `ods`, marts in
    `dm` by default), created if absent."""
    return {n: Warehouse(spark, f"{root.rstrip('/')}/{n}", f"{prefix}{n}") for n in names}
