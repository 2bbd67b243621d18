"""Corpus jobs over a folder of Parquet tables: each applies one operator with
production settings to a whole table and adds the digest columns by which its
results are compared between runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import exact_duplicates
from ledgerlake.llm.language_id import identify_languages, train_language_model
from ledgerlake.llm.language_model import score_texts, train_ngram_model
from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.llm.secret_scan import labelled_tokens, scan_secrets, span_list, train_markov
from ledgerlake.llm.sequence_packing import pack, tokenize
from ledgerlake.llm.shingle_join import similar_documents
from ledgerlake.llm.source_mixing import mix_sources
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.top_k_search import scaled_components, top_k
from ledgerlake.llm.whitening import fit_whitening, fixed_point, whiten
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenize(read_table(spark, folder, "documents"), file)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the ids is held out
    of training, so that accuracy can be measured on it."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs, ~held_out)
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those that fixed
    patterns find, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = scan_secrets(docs, train_markov(labelled_tokens(docs)))
    count = lambda rank: F.size(F.filter("fixed", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_list(F.col("fixed")), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("fixed", "random"))).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = (read_table(spark, folder, "embeddings")
               .select("vec_id", scaled_components(F.col("embedding")).alias("vector")))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document.  A fifth of the ids is held out
    of the counts, so that the model can be judged on it."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, train_ngram_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word trigrams."""
    return similar_documents(read_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that stand
    earlier in the corpus."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted through a cache that starts empty."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), file, run_folder(spark, "token_counts"), by_word=True)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 directions of greatest variance, each
    scaled to unit variance."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    return whiten(vectors, fit_whitening(vectors))
