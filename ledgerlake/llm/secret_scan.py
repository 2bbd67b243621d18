"""Secret scans with fixed patterns and character Markov models.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Two first-order Markov models, of random strings and of ordinary identifiers,
are compared by log-likelihood ratio on every other long token and add those
that look random.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Patterns of the kinds; a shorter run of the last three can never match within a longer one.
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}", "random": "[A-Za-z0-9+/_=-]{20,}"}

#: Characters that the models know.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."

#: Pairs that a character's overall frequency counts for beside those seen.
LEAN = 50

#: Mean log-likelihood ratio per character from which a token counts as random.
RANDOM_FROM = 1.0


def _spans(text: Column, kind: str) -> Column:
    r"""Leftmost non-overlapping matches of a kind, with code-point positions.
    Each step takes the text from the last match's end (\G) through the next
    match, so the running sum of lengths gives the positions.  It runs over
    groups of matches, as many as there are matches in each: adding to one long
    array would copy all earlier matches every time."""
    step, rank = F.lit(rf"(?s)\G.*?({PATTERNS[kind]})"), KINDS.index(kind)
    taken = F.arrays_zip(F.regexp_extract_all(text, step, F.lit(0)).alias("taken"), F.regexp_extract_all(text, step, F.lit(1)).alias("match"))
    span_type = "array<struct<start:int,rank:int,end:int,token:string>>"
    nothing = F.expr(f"cast(array() as {span_type})")

    def add(state: Column, found: Column) -> Column:
        end = state["at"] + F.length(found["taken"])
        span = F.struct((end - F.length(found["match"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), found["match"].alias("token"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        own = F.aggregate(group, F.struct(state["at"].alias("at"), nothing.alias("spans")), add)
        # Wrapped in an array, so that it is worked out once for both uses.
        return F.aggregate(F.array(own), state, lambda all_, new: F.struct(
            new["at"].alias("at"), F.concat(all_["groups"], F.array(new["spans"])).alias("groups")))

    def in_groups(found: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(found))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(found) - 1, size), lambda at: F.slice(found, at + 1, size))
    groups = F.aggregate(F.array(taken), F.expr("cast(array() as array<array<struct<taken:string,match:string>>>)"), lambda _, found: in_groups(found))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{span_type}>)").alias("groups"))
    spans = F.aggregate(groups, start, add_group, lambda state: F.flatten(state["groups"]))
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(nothing)


def find_fixed(text: Column) -> Column:
    """Spans of the fixed patterns by start, then kind.  An assignment counts
    if its value has eight characters."""
    long_enough = lambda s: F.length(F.regexp_extract(s["token"], f"^{ASSIGNMENT}$", 1)) >= 8
    return F.array_sort(F.concat(F.filter(_spans(text, "assign"), long_enough), _spans(text, "access"), _spans(text, "hex")))


def labelled_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 4000) -> DataFrame:
    """Samples to train from: `token` and `secret`.  Values that a fixed
    pattern finds are secrets, the other words of eight or more characters
    ordinary.  They come from the `sample_docs` documents whose ids are first in
    a seeded order; this bounds what the fit reads, not what is scanned."""
    picked = docs.select(F.col(id_col).alias("_picked")).where("_picked is not null").orderBy(F.xxhash64("_picked", F.lit(5)), "_picked").limit(sample_docs)
    text = docs.join(picked, F.col(id_col) == F.col("_picked")).select(F.col(text_col).alias("text"))
    either = "|".join((ASSIGNMENT, PATTERNS["access"], PATTERNS["hex"]))
    value = F.regexp_extract(F.col("token"), f"^{ASSIGNMENT}$", 1)
    secrets = (text.select(F.explode(F.regexp_extract_all("text", F.lit(either), F.lit(0))).alias("token"))
               .select(F.when(value == "", F.col("token")).otherwise(value).alias("token"), F.lit(True).alias("secret")).where("length(token) >= 8"))
    words = text.select(F.explode(F.regexp_extract_all(F.regexp_replace("text", either, " "), F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("token"))
    return secrets.unionByName(words.withColumn("secret", F.lit(False)))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of every pair of characters, random strings over
    ordinary identifiers, from labelled `samples` (`token`, `secret`).  Counts
    are made in Spark; the driver gets one row per label and pair of ALPHABET.
    Rare pairs lean on how often their second character occurs at all."""
    at = lambda step: F.instr(F.lit(ALPHABET), F.substring("token", F.col("i") + step, F.lit(1)))
    pairs = (samples.where("length(token) > 1").select("secret", "token", F.explode(F.expr("sequence(1, length(token) - 1)")).alias("i"))
             .select("secret", at(F.lit(0)).alias("a"), at(F.lit(1)).alias("b")).where("a > 0 and b > 0").groupBy("secret", "a", "b").count())
    n = len(ALPHABET)
    counts = {label: [[0] * n for _ in range(n)] for label in (True, False)}
    for row in pairs.collect():
        counts[row["secret"]][row["a"] - 1][row["b"] - 1] += row["count"]
    log = {}
    for label, table in counts.items():
        single = [1 + sum(column) for column in zip(*table)]
        single = [x / sum(single) for x in single]
        log[label] = [[math.log((x + LEAN * y) / (sum(line) + LEAN)) for x, y in zip(line, single)] for line in table]
    return [r - o for random, ordinary in zip(log[True], log[False]) for r, o in zip(random, ordinary)]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's adjacent characters."""
    table = F.from_json(F.lit("[" + ",".join(f"{x:.4f}" for x in ratios) + "]"), "array<double>")
    at = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(F.slice(at, F.lit(1), F.greatest(F.size(at) - 1, F.lit(0))), F.slice(at, F.lit(2), F.size(at)),
                       lambda a, b: F.coalesce(F.get(table, (a - 1) * len(ALPHABET) + b - 1), F.lit(0.0)))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(pairs), F.lit(1))


def scan_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text: `doc_id`, `fixed` (spans of the fixed
    patterns) and `random` (further long tokens that look random and overlap
    none of them), as arrays of start, rank in KINDS, end and token.  Positions
    count code points, ends are exclusive.  A null text counts as empty; null
    and repeated ids pass through; other columns are ignored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .select("doc_id", find_fixed(text).alias("fixed"), _spans(text, "random").alias("long"))
            .select("doc_id", "fixed", F.filter("long", lambda s: (log_ratio(s["token"], ratios) >= RANDOM_FROM) & ~F.exists(
                "fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))).alias("random")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
