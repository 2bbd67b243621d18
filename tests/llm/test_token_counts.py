"""Cached token counts against the tokenizer libraries themselves."""

import os

import pytest

from ledgerlake.llm import token_counts as tc

#: Made-up texts with odd blanks, special strings and letters that normalisation changes.
TEXTS = [None, "", " \n\t", "Hello  World", "hello world", "Hello\n\tWorld ", "hello world \x1c x\x85y", "<|endoftext|> a", "A<|ENDOFTEXT|>b<|startoftext|>",
         "İstanbul Été ΟΔΟΣ ΟΔΟΣ. ", "it's 12,345.67 & they'll 漢字 🎉🎉", "x" * 5000, "a b " * 3000 + "end", "don ' t", "Hello World"]


def _rows(spark):
    rows = [(i, t, "digest", 7) for i, t in enumerate(TEXTS)] + [(None, "null id", "x", 1), (3, "repeated id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens long").repartition(3)


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_equal_the_library(spark, name, by_word, monkeypatch):
    monkeypatch.setattr(tc, "SLICE", 1000)
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=file)
        count = lambda text: len(model.encode(text))
    else:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(file)
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    docs = _rows(spark)
    cache = f"{spark.sparkContext.getCheckpointDir()}/counts-{name}"
    found = tc.count_tokens(docs, file, cache, by_word, limit=100)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = sorted(((r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()), count(r.text or ""), count(r.text or "") > 100)
                       for r in docs.collect()))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == expected


def test_only_new_texts_are_encoded(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = f"{spark.sparkContext.getCheckpointDir()}/counts-again"
    stored = lambda: spark.read.schema("digest binary, n_tokens long, tokenizer string").parquet(cache).count()
    docs = spark.createDataFrame([(1, "one two"), (2, "one  two"), (3, "three")], "doc_id long, text string")
    assert tc.count_tokens(docs.limit(0), file, cache, True).count() == 0 and stored() == 0
    tc.count_tokens(docs, file, cache, True).collect()
    assert stored() == 2
    more = docs.union(spark.createDataFrame([(4, "four")], docs.schema))
    assert tc.count_tokens(more, file, cache, True).count() == 4 and stored() == 3
    tc.count_tokens(more, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cache).collect()
    assert stored() == 3 + 4
