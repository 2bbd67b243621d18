"""Token counts of texts, kept in a cache of digests.

A text is known by a digest of its content, a tokenizer by a digest of its file
and library.  Texts whose digests are stored take their count from the cache;
of the others each distinct one is encoded once and appended to it, so a corpus
that grows or is counted again costs only its new texts.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: Words whose counts a worker remembers, and characters of a text split at once.
KNOWN_WORDS = 1_000_000
SLICE = 1 << 20

_CACHE = "digest binary, n_tokens long, tokenizer string"


def tokenizer_version(file: str) -> str:
    """Digest of a tokenizer file together with the library that reads it."""
    library = "sentencepiece" if file.endswith(".model") else "tokenizers"
    digest = hashlib.sha256(f"{library} {importlib.metadata.version(library)}\n".encode())
    with open(file, "rb") as f:
        digest.update(f.read())
    return digest.hexdigest()


def _text_counter(file: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of whole texts, without begin and end tokens."""
    if file.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=file)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _slices(text: str) -> Iterator[str]:
    """Consecutive parts of a text, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def _word_counter(count: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """Counts tokens word by word, encoding a word only when it is new.  Words
    have one space between them."""
    known: dict[str, int] = {}

    def of_slice(text: str) -> int:
        words = text.split(" ")
        new = list(set(words).difference(known))
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = list(set(words))
        known.update(zip(new, count(new)))
        return sum(map(known.__getitem__, words))

    return lambda texts: [sum(map(of_slice, _slices(text))) for text in texts]


def _encode(file: str, version: str, by_word: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _text_counter(file)
        if by_word:
            count = _word_counter(count)
        for batch in batches:
            digests, texts = batch.columns
            counts = [count([text.as_py()])[0] for text in texts]
            yield pa.RecordBatch.from_arrays(
                [digests, pa.array(counts, pa.int64()), pa.array([version] * len(counts), pa.string())],
                ["digest", "n_tokens", "tokenizer"])
    return encode


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, by_word: bool = False, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_bytes`, `n_tokens` and `over_limit` (more tokens than
    `limit`) of every row.

    `tokenizer_file` is a .json file of tokenizers or a .model file of
    sentencepiece; executors read it under the same path.  `cache` is a folder
    of Parquet files that any number of tokenizers share; it is made when
    missing.  Runs at the same time may store a count twice, which changes
    nothing.

    Set `by_word` for a tokenizer that drops white space and never joins
    characters across it.  Texts then count as equal when they differ only in
    the length and kind of blanks, and words are encoded once.

    Null and empty texts have no bytes and the tokens of an empty text.  Rows
    with null or repeated ids stay, each with its own count.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_file)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    content = F.trim(F.regexp_replace(text, BLANKS, " ")) if by_word else text
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content"))
            .withColumn("digest", F.unhex(F.sha2("content", 256))))

    spark.createDataFrame([], _CACHE).write.mode("ignore").partitionBy("tokenizer").parquet(cache)

    def stored() -> DataFrame:
        known = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # Copies go before the shuffle, so a text with very many of them reaches no task whole.
    new = rows.select("digest", "content").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    counted = new.mapInArrow(_encode(tokenizer_file, version, by_word), _CACHE)
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)

    return rows.drop("content").join(stored(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
