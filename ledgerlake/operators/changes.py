"""Keyed mutation: reducing a change feed per key and applying it to state.

Three ways of applying changes are offered, one per mode of the payments job:

* newest-wins (`apply_newest`): the newest version of a key wins across
  deliveries, ordered by event time, then change kind (insert < update <
  delete), then delivery position, which is stored with the row; so however a
  feed is split, ordered or replayed, the state is the same.  Deletes stay as
  tombstones.
* three-clause merge (`merge_rows`): delete, replace the whole row, or
  insert, matched against the target as it was before the statement.
* keyed upsert (`upsert_latest`): one row per key, later deliveries winning,
  any change beating the stored row.

Everything is joins, unions and a per-key `row_number`, so Spark shuffles on
the key only.  Feeds and whole states are dealt by key before they are sorted:
most keys have few versions, so sorting them where they are read, too, would only
hold a whole piece of a file in memory once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import op_rank, soft_op_rank
from ledgerlake.schemas import DELIVERY_FIELDS
from ledgerlake.session import instant

# Newest-version order of a change, most significant first.  Stored rows keep the
# delivery position of the line they came from, so it doesn't matter which of two
# versions was applied first.  Rows that came from no delivery win ties of time
# and kind; lines outside any batch (late ones) follow those of all batches.
NEWEST_ORDER = ["event_time", "_op_rank", "src_file IS NULL", "batch_no IS NULL", "batch_no",
                "IF(batch_no IS NULL, src_file, NULL)", "line_no", "src_file", "_stored"]


class MergeCardinalityError(RuntimeError):
    """Several source rows match one stored row in a three-clause merge."""


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the row that is last by `order` (columns or SQL expressions, all
    ascending, nulls first) for each key.  Null keys form a group of their own; filter them first when
    they must not."""
    cols = [(F.expr(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _as_change(changes: DataFrame) -> DataFrame:
    return changes.withColumns({"_op_rank": op_rank("op"), "_stored": F.lit(0)})


def _as_stored(state: DataFrame) -> DataFrame:
    """Stored rows as versions; without columns for it, none has a delivery."""
    unknown = {f: F.lit(None).cast("string" if f == "src_file" else "int")
               for f in DELIVERY_FIELDS if f not in state.columns}
    return state.withColumns({"_op_rank": op_rank("op"), "_stored": F.lit(1), **unknown})


def latest_changes(valid_changes: DataFrame, key: str, order: Sequence[str] = NEWEST_ORDER,
                   within: Sequence[str] = ()) -> DataFrame:
    """The newest valid change per key (and per value of `within`), with its
    delivery position.  Input must hold only valid, typed changes."""
    return newest_per_key(_as_change(valid_changes.repartition(key, *within)), [key, *within], order).drop("_op_rank", "_stored")


def merge_versions(state: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Stored rows and changes side by side, as NEWEST_ORDER compares them."""
    return _as_stored(state).unionByName(_as_change(valid_changes), allowMissingColumns=True)


def newest_rows(state: DataFrame, valid_changes: DataFrame, key: str) -> DataFrame:
    """The state after applying changes newest-wins, for readers that need all
    of it anyway: everything is shuffled once, nothing is stored."""
    return newest_per_key(merge_versions(state, valid_changes).repartition(key), [key], NEWEST_ORDER)


def rank_versions(state: DataFrame, latest: DataFrame, key: str, order: Sequence[str] = NEWEST_ORDER,
                  former: Column | None = None, touched: DataFrame | None = None, held: str | None = None,
                  within: Sequence[str] = ()) -> DataFrame:
    """Versions of every key in `latest` (changes, few for each key): these and
    the stored rows, with `_place` 1 for the one that is kept and `_stored`
    telling stored rows.  The value of `former` in the stored row comes along as
    `_former` in every version, and all values of the column `held` in stored rows
    of the key as `_held`.  With `within`, `latest` may hold all changes: those that
    are not the newest of their key and of these columns are left out, after the one
    shuffle by key.

    Only the stored rows of touched keys take part (a semi-join), so untouched
    state is never shuffled with the changes.  `touched` may name rows with at least the
    keys of `latest` that take less to compute."""
    keys = (latest if touched is None else touched).select(key)
    newest_first = Window.partitionBy(key).orderBy(*[F.expr(c).desc_nulls_last() for c in order])
    versions = merge_versions(state.join(keys, key, "left_semi"), latest)
    if within:
        in_part = Window.partitionBy(key, *within, "_stored").orderBy(*[F.expr(c).desc_nulls_last() for c in order])
        versions = (versions.repartition(key).withColumn("_nth", F.row_number().over(in_part))
                    .where("_stored = 1 OR _nth = 1").drop("_nth"))
    versions = versions.withColumn("_place", F.row_number().over(newest_first))
    of_stored = {"_former": lambda: F.max(F.when(F.col("_stored") == 1, former)),
                 "_held": lambda: F.collect_set(F.when(F.col("_stored") == 1, F.col(held)))}
    wanted = [name for name, given in (("_former", former), ("_held", held)) if given is not None]
    return versions.withColumns({name: of_stored[name]().over(Window.partitionBy(key)) for name in wanted})


def winning_changes(state: DataFrame, latest: DataFrame, touched: DataFrame, key: str, order: Sequence[str],
                    former: Column, held: str, seen: Observation | None = None) -> DataFrame:
    """Of `latest`, one change for each key, those that beat the stored row, with its
    value of `former` as `_former` (null for a new key) and all values of the column
    `held` in stored rows of the key as `_held`.  `touched` names at least the keys
    of `latest`.  `seen` gets the values of `_held` of all changes, those that lose, too,
    as `held` while the result is computed.

    The changes stay where their reduction by key put them; only the stored rows of
    touched keys are dealt by key, too."""
    place = F.struct(*[F.expr(c).alias(f"_{i}") for i, c in enumerate(order)])
    stored = (_as_stored(state.join(touched.select(key), key, "left_semi"))
              .withColumn("_held", F.collect_set(held).over(Window.partitionBy(key))))
    stored = newest_per_key(stored, [key], order)
    pairs = (_as_change(latest).withColumn("_own", place)
             .join(stored.select(key, place.alias("_best"), former.alias("_former"), "_held"), key, "left"))
    if seen is not None:
        pairs = pairs.observe(seen, F.collect_set("_held").alias("held"))
    return pairs.where("_best IS NULL OR _own > _best").drop("_own", "_best", "_op_rank", "_stored")


def version_spans(state: DataFrame, valid_changes: DataFrame, key: str) -> DataFrame:
    """Every version that the state holds while deliveries are applied newest-wins
    in the order of their batches: from batch `_since` (null: from the start) until
    before batch `_until` (null: to the end)."""
    newest_first = Window.partitionBy(key).orderBy(*[F.expr(c).desc_nulls_last() for c in NEWEST_ORDER])
    # A change that is older than a stored row never gets in.
    above = F.sum("_stored").over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 0
    until = F.min(F.when(F.col("_beats"), F.col("batch_no"))).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    since = F.when(F.col("_stored") == 0, F.col("batch_no"))
    return (merge_versions(state, valid_changes).withColumn("_beats", above).withColumns({"_since": since, "_until": until})
            .where("(_stored = 1 OR _beats) AND (_since IS NULL OR _until IS NULL OR _since < _until)")
            .drop("_stored", "_beats", "_op_rank"))


def resolve_versions(state: DataFrame, valid_changes: DataFrame, key: str,
                     order: Sequence[str] = NEWEST_ORDER) -> DataFrame:
    """For every key touched by a change: its kept version among the stored
    row(s) and all changes, with `_stored` telling which won.  The changes are
    reduced per key before they meet the state."""
    latest = latest_changes(valid_changes, key, order)
    return rank_versions(state, latest, key, order).where("_place = 1").drop("_place", "_op_rank")


def apply_newest(state: DataFrame, valid_changes: DataFrame, key: str, run_ts,
                 columns: Sequence[str], order: Sequence[str] = NEWEST_ORDER) -> DataFrame:
    """State after applying changes newest-wins.  Untouched keys keep their
    row; a key whose kept version is a change gets `ingest_ts = run_ts`."""
    winners = resolve_versions(state, valid_changes, key, order)
    winners = winners.withColumn(
        "ingest_ts",
        F.when(F.col("_stored") == 1, F.col("ingest_ts")).otherwise(instant(run_ts)))
    untouched = state.join(valid_changes.select(key).distinct(), key, "left_anti")
    return untouched.select(*columns).unionByName(winners.select(*columns))


def outdated_changes(state: DataFrame, valid_changes: DataFrame, key: str) -> DataFrame:
    """Valid change lines that lose to a newer stored or delivered version of
    the same key, with the kept version's time and op."""
    kept = resolve_versions(state, valid_changes, key).select(
        key,
        F.col("event_time").alias("kept_time"), F.col("op").alias("kept_op"),
        F.col("src_file").alias("_kept_file"), F.col("line_no").alias("_kept_line"),
        F.col("_stored"))
    lines = valid_changes.select(key, "src_file", "line_no", "event_time", "op")
    j = lines.join(kept, key, "inner")
    lost = (F.col("_stored") == 1) | (F.col("_kept_file") != F.col("src_file")) \
        | (F.col("_kept_line") != F.col("line_no"))
    return j.where(lost).select(
        "src_file", "line_no", key, "event_time", "op",
        F.when(F.col("_stored") == 1, F.lit("stored")).otherwise(F.lit("change")).alias("winner"),
        "kept_time", "kept_op")


def moved_day(state: DataFrame, valid_changes: DataFrame, key: str) -> DataFrame:
    """Stored keys whose kept version is a change dated on another UTC day."""
    kept = resolve_versions(state, valid_changes, key).where(F.col("_stored") == 0)
    old = state.select(key, F.to_date("event_time").alias("old_dt"), F.col("op").alias("old_op"))
    return (old.join(kept.select(key, F.to_date("event_time").alias("new_dt"),
                                 F.col("op").alias("new_op")), key, "inner")
            .where(F.col("old_dt") != F.col("new_dt"))
            .select(key, "old_dt", "new_dt", "old_op", "new_op"))


# ---------------------------------------------------------------- merge


def merge_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str],
                    source_filter: Column | None = None) -> DataFrame:
    """Keys that would make a merge fail: present in the target and carried
    by two or more source rows.  Null keys never match."""
    src = source if source_filter is None else source.where(source_filter)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (src.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("change_rows"))
                .where(F.col("change_rows") > 1))
    return repeated.join(target.select(*keys).distinct(), list(keys), "left_semi")


def check_cardinality(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise MergeCardinalityError when a stored row would match several source rows."""
    if merge_conflicts(target, source, keys).limit(1).count():
        raise MergeCardinalityError(f"several source rows match one stored row on {list(keys)}")


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str],
               op_col: str | None = None) -> DataFrame:
    """Three-clause merge against the target as it was before the statement.

    With `op_col`: a matched key with op D loses its row(s); a matched key with
    op I or U gets the whole source row (every stored copy is replaced); other
    ops leave the target alone; an unmatched I or U is inserted; everything
    else is dropped.  Without `op_col`, every match is replaced and every
    unmatched source row inserted.  Raises MergeCardinalityError when a stored
    row would match several source rows.
    """
    check_cardinality(target, source, keys)
    # Null keys match nothing, so their rows go around the join.
    keyless = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    added = source.where(keyless) if op_col is None else source.where(keyless & F.col(op_col).isin("I", "U"))
    unmatched = target.where(keyless).select(*columns).unionByName(added.select(*columns))
    t = target.where(~keyless).select(*columns).withColumn("_in_t", F.lit(True)).alias("t")
    s = source.where(~keyless).select(*columns).withColumn("_in_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    if op_col is None:
        take_source = in_s
        keep = F.lit(True)
    else:
        sop = F.col(f"s.{op_col}")
        is_upsert = F.coalesce(sop.isin("I", "U"), F.lit(False))
        is_delete = F.coalesce(sop == "D", F.lit(False))
        take_source = in_s & is_upsert
        keep = (in_t & ~(in_s & is_delete)) | (~in_t & in_s & is_upsert)
    return j.where(keep).select(*[
        F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]).unionByName(unmatched)


def match_changes(state: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """What a three-clause merge would do with each distinct change line."""
    lines = changes.dropDuplicates(["src_file", "line_no"]).select("src_file", "line_no", key, "op")
    per_key = lines.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"))
    stored = state.select(key).distinct().withColumn("_matched", F.lit(True))
    # Null keys match nothing, so their lines go around the joins.
    j = (lines.where(F.col(key).isNotNull()).join(stored, key, "left").join(per_key, key, "left")
         .unionByName(lines.where(F.col(key).isNull()), allowMissingColumns=True))
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    upsert = F.coalesce(F.col("op").isin("I", "U"), F.lit(False))
    delete = F.coalesce(F.col("op") == "D", F.lit(False))
    action = (F.when(matched & delete, "delete").when(matched & upsert, "update")
              .when(~matched & upsert, "insert").otherwise("ignore"))
    return j.select("src_file", "line_no", key, "op", matched.alias("matched"),
                    action.alias("action"), F.coalesce(F.col("_n"), F.lit(1)).cast("bigint")
                    .alias("rows_for_key"))


# ---------------------------------------------------------------- upsert


def soft_order(stored_flag: str = "_change") -> list[Column]:
    """Keyed-upsert order: any change beats the stored row, then batch,
    time, change kind (null < I < U < D < other) and line."""
    return [F.col(stored_flag), F.col("batch_no"), F.col("event_time"),
            soft_op_rank("op"), F.col("line_no"), F.col("src_file")]


def upsert_latest(target: DataFrame, rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keyed upsert: one row per key of target or rows, the last row by
    `soft_order` winning.  Rows with a null key are rejected."""
    rows = rows.where(F.col(key).isNotNull())
    latest = newest_per_key(rows.withColumn("_change", F.lit(1)), [key], soft_order())
    t = target.select(*columns).withColumns({
        "_change": F.lit(0), "batch_no": F.lit(None).cast("int"),
        "line_no": F.lit(None).cast("int"), "src_file": F.lit(None).cast("string")})
    touched = t.join(latest.select(key), key, "left_semi")
    untouched = target.select(*columns).join(latest.select(key), key, "left_anti")
    winners = newest_per_key(
        touched.unionByName(latest.select(*columns, "_change", "batch_no", "line_no", "src_file")),
        [key], soft_order())
    return untouched.unionByName(winners.select(*columns))


def replace_keys(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every target row whose key appears in rows, then add rows."""
    return target.join(rows.select(*keys).distinct(), list(keys), "left_anti") \
        .select(*rows.columns).unionByName(rows)
