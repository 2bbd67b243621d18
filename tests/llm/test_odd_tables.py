"""Operators over tables whose columns bear unlucky names, and over expressions
that nobody would write.  All rows are made up."""

import random

from ledgerlake.llm.exact_dedup import drop_exact_duplicates
from ledgerlake.llm.license_scan import evaluate
from ledgerlake.llm.shingle_join import drop_similar
from ledgerlake.llm.source_mixing import mix_sources, repeat_documents

NAMES = ["_dropped", "component_id", "keep_id", "_row", "_times", "row", "times", "each", "copy", "document", "size"]


def test_columns_keep_their_values(spark):
    text = "one two three four five six seven"
    rows = [(i, text if i < 3 else f"{text} {i} " * i, "s", *[f"{n} {i}" for n in NAMES]) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    for keep in (drop_exact_duplicates, drop_similar, repeat_documents):
        kept = keep(docs)
        assert kept.columns == docs.columns
        assert set(kept.collect()) <= set(docs.collect()) and kept.count() > 0
        assert keep(docs.limit(0)).count() == 0
    assert mix_sources(docs).columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]


def test_any_expression_has_a_value():
    rng = random.Random(1)
    parts = ["MIT", "GPL-2.0", "with", "and", "or", "(", ")", "Classpath"]
    for _ in range(20_000):
        names, free = evaluate(" ".join(rng.choices(parts, k=rng.randrange(12))))
        assert isinstance(free, bool) and not {"(", ")", "and", "or", "with"}.intersection(names)
    assert evaluate("MIT WITH (a OR b)") == (["mit"], True)
