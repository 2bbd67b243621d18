"""Erasing users from the stored transactions and from all delivered lines.

The state and the kept deliveries lose the user's id, so that no replay brings it
back; every other value stays, and with it all revenue.  Deliveries are kept
in groups of files, whose number follows the size of the feed and not the number of
files.  Only days and groups that held one of the users are written again, and a run that was cut short is finished by running it
again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.ingest import DAY, REPLACED
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.jsonl import CORRUPT, parse_lines, replace_value

#: What stands in place of an erased user's id.
ERASED = "erased"

#: Partition column of kept deliveries: the group that the file belongs to.
FILE = "file_group"

#: Name of the table that lists the data files which still hold erased users.
OLD_FILES = "files_to_delete"


def keep_delivery(wh: Warehouse, rows: DataFrame, table: str, groups: int = 16) -> DataFrame:
    """Store delivered lines, parsed or not, so that a few files can be rewritten
    without the others."""
    return wh.save(rows.withColumn(FILE, F.pmod(F.xxhash64("src_file"), F.lit(groups)).cast("int")), table, partition_by=[FILE])


def _without_ids(users: list[str]) -> Callable[[DataFrame], DataFrame]:
    def change(rows: DataFrame) -> DataFrame:
        held = F.coalesce(F.col("user_id").isin(users), F.lit(False))
        return rows.withColumns({"_held": held, "user_id": F.when(held, F.lit(ERASED)).otherwise(F.col("user_id"))})
    return change


def _without_ids_in_text(users: list[str]) -> Callable[[DataFrame], DataFrame]:
    def change(lines: DataFrame) -> DataFrame:
        """A readable line keeps everything but the user's id; an unreadable one
        that contains an id anywhere becomes empty."""
        named = F.lit(False)
        for user in users:
            named = named | F.contains("line", F.lit(user))
        own = F.coalesce(F.col("user_id").isin(users), F.lit(False))
        broken = F.col(CORRUPT).isNotNull() & named
        erased = F.when(broken, F.lit("")).when(own, replace_value("line", "user_id", users, ERASED)).otherwise(F.col("line"))
        columns = [c for c in lines.columns if c not in ("src_file", "line_no")]
        return (parse_lines(lines, ["user_id"], keep=columns)
                .withColumns({"_held": F.coalesce(broken | own, F.lit(False)), "line": erased}).drop("user_id", CORRUPT))
    return change


def _erase(wh: Warehouse, table: str, part: str, place: Column, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rewrite the partitions of a table that hold a user; returns the number of
    changed rows by place."""
    wh.recover(table)
    stored = wh.table(table)
    held = change(stored.withColumn("_file", F.col("_metadata.file_path"))).where("_held")
    found = wh.save(held.groupBy(F.col(part).alias("part"), place.alias("place"), "_file").count(), f"{table}__erased")
    # One value for each day or group of files.
    parts = [r[0] for r in found.select("part").distinct().collect()]
    if parts:
        old = found.select(F.lit(table).alias("table"), F.col("_file").alias("path")).distinct()
        wh.save(old, OLD_FILES, mode="append")
        touched = F.col(part).isin([p for p in parts if p is not None])
        rows = stored.where(touched | F.col(part).isNull() if None in parts else touched)
        wh.replace_partitions(table, change(rows).drop("_held"), part, [])
    return found.groupBy("place").agg(F.sum("count").alias("changed_rows"))


def erase_users(wh: Warehouse, users: Collection[str], transactions: str = "transactions",
                changes: str = "txn_changes", lines: str = "txn_raw_lines") -> DataFrame:
    """Erase users from the transaction state, the kept change records and the
    kept raw lines (both stored by `keep_delivery`).

    Versions kept for withdrawing a delivery lose the users, too.  Returns the
    number of changed rows by `source` (the table) and `place`: the UTC day of a
    stored transaction, else the delivered file.  A second run changes nothing.

    The files that were replaced still hold the users: they are listed in the
    table `files_to_delete`, for you to delete once no reader needs them."""
    users = sorted(set(users) - {ERASED})
    if "" in users:
        raise ValueError("an empty user id would match every line")
    ids, file = _without_ids(users), F.col("src_file")
    if wh.exists(f"{transactions}{REPLACED}"):
        _erase(wh, f"{transactions}{REPLACED}", "batch_no", file, ids)
    done = [_erase(wh, transactions, DAY, F.col(DAY).cast("string"), ids), _erase(wh, changes, FILE, file, ids),
            _erase(wh, lines, FILE, file, _without_ids_in_text(users))]
    named = [rows.select(F.lit(name).alias("source"), "place", "changed_rows") for name, rows in zip((transactions, changes, lines), done)]
    return named[0].unionByName(named[1]).unionByName(named[2])
