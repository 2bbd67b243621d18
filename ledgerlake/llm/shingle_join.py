"""Joining documents whose word n-gram sets are similar (Jaccard).

A pair that reaches the threshold must share a token among the first few of
each set, whatever global order of tokens is used.  Rare tokens come first in
every order used here; ties are broken in several different ways, and a pair
must share such a prefix token under each of them before its whole sets are
compared.

Tokens are counted in packed arrays first, since one that occurs in a single
document links nothing: most documents have too few shared tokens and drop out.
In a group of near copies every document is first compared with the one that
has the fewest tokens of its own.  Later only pairs between groups that this did
not connect are compared, so a group of copies never makes all its pairs.

Many near copies can share a token and still lie too far from each other to
link.  Where a token joins many groups, each document is described by how it
differs from one of them, the hub.  Two documents that are similar, but not both
similar to the hub, must have some of those differences in common, and only such
pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.packed_keys import cut_bytes, dealt, from_bytes, from_tally, part_count, part_of, runs, tally
from ledgerlake.llm.text_bytes import chunks, mix, word_hashes
from ledgerlake.session import shared_root

#: Bytes kept of a token's hash beside the part that it is dealt to.
TOKEN_BYTES = 5

#: Salts of the token orders.
ORDERS = (0x2545F4914F6CDD1D, 0x9E6C63D0876A9F4B, 0xC2B2AE3D27D4EB4F)

#: A token that joins more groups than this has its documents described by their differences.
CROWD = 16

_DEAL = "part int, block long, tokens binary, counts binary, ranks binary, ids binary, sizes binary, sets binary"
_NAMES = [c.split()[0] for c in _DEAL.split(", ")]
_DEAL_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in _NAMES[2:])])
_SET = "doc_id long, n_shingles long, set_key binary, tokens binary, ranks binary"
_SET_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("tokens", pa.binary()), ("ranks", pa.binary())])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a text with fewer
    words has one for all of them, one without words none."""
    for chunk in chunks(texts):
        hashes, first = word_hashes(chunk)
        grams = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            grams = (grams + hashes[k:k + len(grams)]) * np.uint64(0x9FB21C651E98DF25)
        grams = mix(grams)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= words:
                found = np.sort(grams[start:end - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif end > start:
                whole = np.full(1, end - start, np.uint64)
                for h in hashes[start:end]:
                    whole = mix(whole * np.uint64(3) + h)
                yield whole
            else:
                yield np.empty(0, np.uint64)


def _deal_tokens(words: int, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens of a block of documents by part, and the block's documents."""
        for number, batch in enumerate(batches):
            block = TaskContext.get().partitionId() << 32 | number
            sets = list(shingle_sets(batch.column(1), words))
            sizes = np.array([len(s) for s in sets], "<u4")
            keys = np.array([[s.sum(), mix(s ^ np.uint64(ORDERS[0])).sum()] for s in sets], "<u8")
            tokens, row = np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
            del sets
            ids = batch.column(0).to_numpy().astype("<i8")
            rows = [dict(part=block % parts, block=block, ids=ids.tobytes(), sizes=sizes.tobytes(), sets=keys.tobytes())]
            for part, own in dealt(part_of(tokens, parts)):
                counts = tally(row[own])
                rows.append(dict(part=part, block=block, sets=keys[counts[0], 0].tobytes(), tokens=cut_bytes(tokens[own], TOKEN_BYTES),
                                 counts=counts.tobytes()))
            yield pa.RecordBatch.from_pylist(rows, _DEAL_SCHEMA)
    return deal


def _keep_shared(group: pa.Table) -> pa.Table:
    """Of a part's tokens, those that occur in several different sets, with a
    rank that grows with their number.  Copies of one set count once."""
    rows = group.to_pylist()
    dealt_rows = [r for r in rows if r["tokens"] is not None]
    out = [r for r in rows if r["tokens"] is None]
    if dealt_rows:
        tokens = [from_bytes(r["tokens"], TOKEN_BYTES) for r in dealt_rows]
        edges = np.cumsum([0, *map(len, tokens)])
        sets = np.concatenate([np.repeat(np.frombuffer(r["sets"], "<u8"), from_tally(r["counts"])[1]) for r in dealt_rows])
        every = np.concatenate(tokens)
        order = np.lexsort((sets, every))
        starts, lengths = runs(every[order])
        new = np.append(True, (sets[order][1:] != sets[order][:-1]))
        new[starts] = True
        different = np.add.reduceat(new.astype(np.int64), starts)
        rank = np.empty(edges[-1], np.uint8)
        rank[order] = np.repeat(np.minimum(np.log2(different) * 8, 255).astype(np.uint8), lengths)
        for row, own, a, b in zip(dealt_rows, tokens, edges, edges[1:]):
            shared = rank[a:b] > 0
            if shared.any():
                out.append(row | dict(sets=None, tokens=cut_bytes(own[shared], TOKEN_BYTES), ranks=rank[a:b][shared].tobytes(),
                                      counts=tally(np.repeat(*from_tally(row["counts"]))[shared]).tobytes()))
    return pa.Table.from_pylist(out, _DEAL_SCHEMA)


def _gather_documents(percent: int):
    def gather(group: pa.Table) -> pa.Table:
        """A block's documents; those with enough shared tokens to be similar
        to another one keep them."""
        rows = group.to_pylist()
        about = next(r for r in rows if r["ids"] is not None)
        ids, sizes = np.frombuffer(about["ids"], "<i8"), np.frombuffer(about["sizes"], "<u4").astype(np.int64)
        rows = [r for r in rows if r["tokens"]]
        document = np.concatenate([np.empty(0, np.int64), *(np.repeat(*from_tally(r["counts"])) for r in rows)])
        tokens = np.concatenate([np.empty(0, np.uint64), *(from_bytes(r["tokens"], TOKEN_BYTES) | np.uint64(r["part"] << 8 * TOKEN_BYTES) for r in rows)])
        ranks = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(r["ranks"], np.uint8) for r in rows)])
        order, edges = np.argsort(document, kind="stable"), np.cumsum(np.append(0, np.bincount(document, minlength=len(ids))))
        tokens, ranks, out = tokens[order], ranks[order], []
        for k, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
            enough = sizes[k] > 0 and 100 * (b - a) >= percent * sizes[k]
            out.append((int(ids[k]), int(sizes[k]), about["sets"][16 * k:16 * k + 16], tokens[a:b].tobytes() if enough else None,
                        ranks[a:b].tobytes() if enough else None))
        return pa.Table.from_pylist([dict(zip(_SET_SCHEMA.names, x)) for x in out], _SET_SCHEMA)
    return gather


def prefixes(tokens: np.ndarray, ranks: np.ndarray, size: int, percent: int) -> Iterator[np.ndarray]:
    """Of a document's shared tokens, those in its prefix under each order.
    Two similar sets have `needed` tokens in common, so any `size - needed + 1`
    tokens hold one of them; unshared tokens are the rarest and come first."""
    needed = -(-percent * size // 100)
    length = size - needed + 1 - (size - len(tokens))
    for salt in ORDERS:
        yield tokens[np.lexsort((mix(tokens ^ np.uint64(salt)), ranks))[:max(length, 0)]]


def _emit_prefixes(percent: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, ranks = np.frombuffer(row["tokens"], "<u8"), np.frombuffer(row["ranks"], np.uint8)
                first = next(prefixes(tokens, ranks, row["n_shingles"], percent))
                yield pa.RecordBatch.from_arrays([pa.array(first.astype(np.int64)), *(pa.array(np.full(len(first), x)) for x in (
                    row["doc_id"], row["n_shingles"], len(tokens)))], ["token", "doc_id", "n", "shared"])
    return emit


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that pass the filter of every order and whose sets are similar."""
        for batch in batches:
            kept = []
            for row in batch.to_pylist():
                sides = [(np.frombuffer(row[f"{s}_tokens"], "<u8"), np.frombuffer(row[f"{s}_ranks"], np.uint8), row[f"{s}_n"]) for s in "ab"]
                met = all(np.isin(x, y).any() for x, y in zip(*(prefixes(*side, percent) for side in sides)))
                if met:
                    common = len(np.intersect1d(sides[0][0], sides[1][0], assume_unique=True))
                    if 100 * common >= percent * (row["a_n"] + row["b_n"] - common):
                        kept.append((row["a"], row["b"]))
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["a", "b"])
    return verify


def _emit_differences(percent: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How document `a` differs from hub `b`: the tokens that only one of
        them has, with their place in an order that all documents around the hub
        share.  Unshared tokens of `a` take the first places, then come its other
        ones, then those that it lacks, the most common first, and last (as token
        -1) the hub's unshared ones.  A row without a token says if both link."""
        for batch in batches:
            for row in batch.to_pylist():
                own, hub = (np.frombuffer(row[f"{s}_tokens"], "<u8") for s in "ab")
                ranks, hub_ranks = (np.frombuffer(row[f"{s}_ranks"], np.uint8).astype(np.int64) for s in "ab")
                size, more, lacks = row["a_n"], ~np.isin(own, hub), ~np.isin(hub, own)
                common = len(own) - int(more.sum())
                tokens = np.concatenate([own[more], hub[lacks]])
                order = np.lexsort((mix(tokens), np.concatenate([ranks[more], 512 - hub_ranks[lacks]])))
                tokens = tokens[order].astype(np.int64)
                if row["b_n"] > len(hub):
                    tokens = np.append(tokens, -1)
                places = size - len(own) + 1 + np.arange(len(tokens))
                # A similar partner lies at most this many tokens away.
                near = places <= size * (100 - percent) // percent + 1
                tokens, places = [None, *tokens[near].tolist()], [0, *places[near].tolist()]
                same = lambda x: [x] * len(tokens)
                yield pa.RecordBatch.from_pydict(dict(
                    doc_id=same(row["a"]), hub=same(row["b"]), n=same(size), away=same(size + row["b_n"] - 2 * common),
                    linked=same(100 * common >= percent * (size + row["b_n"] - common)), difference=pa.array(tokens, pa.int64()), place=places))
    return emit


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams.

    Words are runs without blanks, with A-Z lower-cased.  Two documents link if
    their common n-grams are at least `percent` in a hundred of those in
    either.  Returns one row per row of `docs` with a non-null id: `doc_id`,
    `n_shingles` and `component_id`, the smallest id that links lead to.
    Documents without words (null texts too) link with nothing.  Repeated rows
    are linked copies; other columns are ignored; an empty table gives an empty
    result.  `docs` must give the same rows in the same order when read again,
    as a stored table does, so that lost tasks can be repeated.
    """
    shared_root(docs.sparkSession)
    parts = part_count(docs, text_col)
    sets = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).where("id is not null")
            .mapInArrow(_deal_tokens(words, parts), _DEAL)
            .groupBy("part").applyInArrow(_keep_shared, _DEAL)
            .groupBy("block").applyInArrow(_gather_documents(percent), _SET).checkpoint())

    # One document stands for all with the same set.
    alike = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    first = (sets.where("tokens is not null").join(alike.select(F.col("first_id")), F.col("doc_id") == F.col("first_id"), "left_semi")
             .dropDuplicates(["doc_id"]).checkpoint())
    postings = first.mapInArrow(_emit_prefixes(percent), "token long, doc_id long, n long, shared long").checkpoint()

    def with_sets(pairs: DataFrame) -> DataFrame:
        for s in "ab":
            pairs = pairs.join(first.selectExpr(f"doc_id {s}", f"n_shingles {s}_n", f"tokens {s}_tokens", f"ranks {s}_ranks"), s)
        return pairs

    def compared(pairs: DataFrame) -> DataFrame:
        return with_sets(pairs).mapInArrow(_verify(percent), "a long, b long").checkpoint()

    # Each document against the one it meets most often that has the fewest unshared tokens.
    hubs = postings.groupBy("token").agg(F.min(F.struct(F.expr("n - shared").alias("own"), "doc_id")).alias("hub")).select("token", "hub.*").withColumnRenamed("doc_id", "b")
    met = (postings.join(hubs, "token").where("doc_id <> b").groupBy(F.col("doc_id").alias("a"), "b").count()
           .groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b"))
    links = compared(met)

    # Then all pairs between components that share a prefix token and can reach the threshold:
    # with at most `shared` tokens in common, a partner has at most `reach` in all.
    reach = F.floor(F.expr(f"shared * 100 / {percent}D + 1e-6")) + F.col("shared") - F.col("n")
    placed = (postings.join(connected_components(links), F.col("doc_id") == F.col("id"), "left")
              .select("token", "doc_id", "n", reach.alias("reach"), F.coalesce("component", "doc_id").alias("component")))
    joined = placed.groupBy("token").agg(F.countDistinct("component").alias("joins")).where("joins > 1")
    everywhere = placed.join(joined, "token").checkpoint()
    placed = everywhere.where(F.col("joins") <= CROWD)
    groups = placed.groupBy("token", "component").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    apart = (groups.join(groups.selectExpr("token", "component other", "least other_least", "most other_most"), "token")
             .where("component < other and least <= other_most and other_least <= most"))
    sides = placed.selectExpr("token", "component other", "doc_id other_id", "n other_n", "reach other_reach")
    pairs = (placed.join(apart, ["token", "component"]).where("n <= other_most and other_least <= reach").join(sides, ["token", "other"])
             .where("n <= other_reach and other_n <= reach")
             .selectExpr("least(doc_id, other_id) a", "greatest(doc_id, other_id) b"))

    # Around the hub of a token that joins many components, pairs with enough differences in common.
    around = everywhere.where(F.col("joins") > CROWD).join(hubs, "token").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    differences = (with_sets(around).mapInArrow(_emit_differences(percent), "doc_id long, hub long, n long, away long, linked boolean, difference long, place long")
                   .checkpoint())
    links = links.unionByName(differences.where("difference is null and linked").selectExpr("doc_id a", "hub b")).checkpoint()
    apart = (differences.where("difference is not null").join(connected_components(links), F.col("doc_id") == F.col("id"), "left")
             .select("hub", "difference", "doc_id", "n", "away", "place", F.coalesce("component", "doc_id").alias("component")))
    others = apart.select("hub", "difference", *(F.col(c).alias(f"other_{c}") for c in apart.columns[2:]))
    alike_by = f"greatest(1, (away + other_away - (n + other_n) * {100 - percent} div {100 + percent} + 1) div 2)"
    pairs = pairs.unionByName(
        apart.join(others, ["hub", "difference"])
        .where(f"doc_id < other_doc_id and component <> other_component and place <= away - {alike_by} + 1 and other_place <= other_away - {alike_by} + 1")
        .selectExpr("doc_id a", "other_doc_id b")).distinct()
    components = connected_components(links.unionByName(compared(pairs)))
    return (sets.join(alike, "set_key", "left").join(components, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` that stay: of each group, those with the smallest id."""
    dropped = similar_documents(docs, id_col, text_col, words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")
