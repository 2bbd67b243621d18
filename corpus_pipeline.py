"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables; what it returns is stored as Parquet before the next one
reads it.  All but the last return documents with unchanged columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import drop_exact_duplicates
from ledgerlake.llm.language_id import keep_known_languages, train_language_model
from ledgerlake.llm.sequence_packing import pack, tokenize
from ledgerlake.llm.shingle_join import drop_similar
from ledgerlake.llm.source_mixing import repeat_documents
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs, train_language_model(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its word
    five-grams."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    pieces = tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", keep_distinct),
    ("near deduplication", keep_dissimilar),
    ("source mixing", mix),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing each result in a new folder
    under the session's shared one."""
    folder, docs = run_folder(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
