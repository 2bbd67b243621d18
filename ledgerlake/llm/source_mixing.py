"""Mixing corpus sources to target weights by Sainte-Lague apportionment.

Every source's documents are laid end to end within seeded shards and cut into
blocks of about equal token counts.  Blocks are allocated to sources, and each
source's blocks to its shards, by highest quotients `votes / (2 * seats + 1)`.
A seeded order then picks the blocks of each shard.  Everything is a built-in
Spark expression, and no window holds more than one shard's documents or one
row per shard of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

#: No document is repeated more often than this.
MAX_REPEATS = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(items: DataFrame, group: list[str], votes: str, seats: str) -> DataFrame:
    """Allocate each group's whole number of `seats` to its rows in proportion
    to `votes`, by the highest quotients of the Sainte-Lague method, and add
    them as `quota`.

    With n rows and T seats the divisor that settles the allocation lies
    between sum/(T + n/2) and sum/(T - n/2).  Seats certain under both bounds
    are given at once; only the few quotients between the bounds are ranked.
    """
    all_rows = Window.partitionBy(*group)
    items = (items.withColumn("_sum", F.sum(votes).over(all_rows)).withColumn("_n", F.count(F.lit(1)).over(all_rows))
             .withColumn("_low", F.expr(f"if(_sum > 0, greatest(0, ceil({votes} * ({seats} - _n / 2) / _sum - 0.5) - 1), 0)"))
             .withColumn("_high", F.expr(f"if(_sum > 0, floor({votes} * ({seats} + _n / 2) / _sum + 0.5) + 1, 0)"))
             .withColumn("_open", F.col(seats) - F.sum("_low").over(all_rows))
             .withColumn("_item", F.struct(*[c for c in items.columns if c not in group])))
    ranked = items.select("*", F.explode_outer(F.expr("if(_high > _low, sequence(_low, _high - 1), array())")).alias("_seat"))
    order = Window.partitionBy(*group).orderBy(F.expr(f"{votes} / (2 * _seat + 1)").desc_nulls_last(), "_item")
    won = F.when(F.col("_seat").isNotNull() & (F.row_number().over(order) <= F.col("_open")), 1).otherwise(0)
    return (ranked.withColumn("_won", won).groupBy(*group, "_item", "_low").agg(F.sum("_won").alias("_won"))
            .select(*group, "_item.*", (F.col("_low") + F.col("_won")).cast("long").alias("quota")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Share the sum of `source_size` among sources by weight.  Sources in
    code-point order, null last, take the weights in turn.  A target stops at
    MAX_REPEATS times its source's size and the excess is shared again by
    weight; `sizes` has one row per source."""
    cycle = F.element_at(F.array(*map(F.lit, map(float, weights))),
                         ((F.row_number().over(Window.orderBy("source")) - 1) % len(weights) + 1).cast("int"))
    capped = Window.orderBy("_fills", "_weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    rows = (sizes.withColumn("_weight", cycle).withColumn("_cap", F.col("source_size") * float(MAX_REPEATS))
            .withColumn("_fills", F.col("_cap") / F.col("_weight"))
            .withColumn("_left", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(capped), F.lit(0.0)))
            .withColumn("_sharing", F.sum("_weight").over(Window.partitionBy()) - F.coalesce(F.sum("_weight").over(capped), F.lit(0.0)))
            # The level at which weights would share what smaller sources leave; the first
            # source that it does not fill sets the level of all that follow.
            .withColumn("_level", F.col("_left") / F.col("_sharing")))
    level = F.max(F.when(F.col("_level") <= F.col("_fills"), F.col("_level"))).over(Window.partitionBy())
    return rows.select(*sizes.columns,
                       F.least(F.col("_cap"), F.col("_weight") * F.coalesce(level, F.lit(float("inf")))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", block_tokens: int = 256,
                docs_per_shard: int = 16384, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of `docs`: `doc_id`, `size` (words), `source_size`,
    `target` (words its source should give), `taken` (words the mix takes of the
    document, repeats counted, at most MAX_REPEATS times its size) and `source`.  Null and empty texts have size 0 and are never taken.  A null
    source is a source of its own.  Repeated rows are separate documents.
    Other columns are ignored; an empty table gives an empty result.  The same
    seed and rows give the same mix.
    """
    shared_root(docs.sparkSession)
    # Keys keep the code-point order of sources; the key of a null source follows all others.
    key = F.coalesce(F.concat(F.lit("k"), F.col(source_col).cast("string")), F.lit("l"))
    sized = docs.select(F.col(id_col).alias("doc_id"), key.alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    shards = sized.count() // docs_per_shard + 1
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))

    # Blocks of each source's part of a shard; they differ by one word at most.
    parts = (sized.groupBy("source", "shard").agg(F.sum("size").alias("part_size"))
             .withColumn("blocks", F.expr(f"if(part_size > 0, greatest(1, round(part_size / {block_tokens})), 0)").cast("long")))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"), F.sum("blocks").alias("source_blocks"))
    votes = (source_targets(sources, weights)
             .withColumn("votes", F.expr("if(source_size > 0, source_blocks * target / source_size, 0D)"))
             .withColumn("seats", F.round(F.sum("votes").over(Window.partitionBy())).cast("long"))
             .withColumn("mix", F.lit(0)))
    quotas = (apportion(votes, ["mix"], "votes", "seats")
              .select("source", "source_size", "target", F.expr(f"least(quota, {MAX_REPEATS} * source_blocks)").alias("source_quota")))
    parts = apportion(parts.join(quotas, "source"), ["source"], "blocks", "source_quota")

    # Whole repeats of a part, then the blocks that come first in a seeded order.
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "source", "shard", "block"), "block")
    chosen = (parts.where("blocks > 0 and quota % blocks > 0")
              .select("source", "shard", F.expr("quota % blocks").alias("picks"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
              .withColumn("rank", F.row_number().over(order)).where("rank <= picks")
              .select("source", "shard", "block", F.lit(1).alias("picked")))
    line = Window.partitionBy("source", "shard").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (sized.where("size > 0").withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
              .join(parts, ["source", "shard"])
              .withColumn("block", F.explode(F.expr(
                  "sequence(((start + 1) * blocks - 1) div part_size, ((start + size) * blocks - 1) div part_size)")))
              .join(chosen, ["source", "shard", "block"], "left")
              .withColumn("words", F.expr("least(start + size, (block + 1) * part_size div blocks)"
                                          " - greatest(start, block * part_size div blocks)")))
    taken = (pieces.groupBy("source", "shard", "start", "doc_id", "size", "source_size", "target")
             .agg(F.sum(F.expr("words * (quota div blocks + coalesce(picked, 0))")).alias("taken")))
    empty = sized.where("size = 0").join(quotas, "source").withColumn("taken", F.lit(0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", "taken", F.expr("if(source = 'l', null, substr(source, 2))").alias("source")]
    return taken.select(columns).unionByName(empty.select(columns))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), id_col: str = "doc_id",
                     text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as whole documents: each row of `docs` as many times as the mix
    takes its words.  Parts of a document are rounded up or down by a seeded
    draw in proportion, so a source's words stay near its target.  Rows are
    told apart by id, text and source together, so null and repeated ids are
    mixed like any other; rows that agree in all three share out what the mix
    takes of them.  Columns keep their names and values, whatever they are
    called; an empty table stays empty."""
    row = F.xxhash64(id_col, text_col, source_col)
    keyed = docs.select(F.struct("*").alias("document"), row.alias("row"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(options.get("seed", 17) + 1)), F.lit(1 << 20)) / (1 << 20)
    taken = (mix_sources(keyed, weights, "row", "text", "source", **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias("row"))
             .agg(F.sort_array(F.collect_list(F.floor(F.col("taken") / F.col("size") + draw).cast("int")), asc=False).alias("each")))
    place = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return (keyed.select("row", "document").join(taken, "row")
            .withColumn("times", F.get("each", place - 1)).where("times > 0")
            .withColumn("copy", F.explode(F.expr("sequence(1, times)"))).select("document.*"))
