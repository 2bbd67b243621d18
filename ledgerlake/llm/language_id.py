"""Language identification with string kernels.

Two texts are compared by the byte n-grams of several lengths that both
contain (a blended-spectrum presence kernel, normalised by their numbers of
n-grams).  Nystroem landmarks stand in for the whole training set, kernel
ridge regression fits one output per language against the rest, and texts are
scored in batches by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text_bytes import Chunk, chunks, prefix_sums

#: Lengths of the n-grams in bytes, and slots their hashes fall into.
ORDERS = (2, 3, 4)
SLOT_BITS = 14

#: Texts handled at once, each of which takes 64 KB.
CHUNK_ROWS = 1024

#: What a text without letters is.
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # packed n-gram presence, a row per landmark
    weights: np.ndarray    # landmarks x languages
    usual_size: float      # n-grams of a usual text
    least: np.ndarray      # evidence that a text of each language has at least


def presence(chunk: Chunk) -> np.ndarray:
    """A row per text with 1 in the slots of the n-grams that it contains."""
    rows = len(chunk.bounds) - 1
    found = np.zeros((rows, 1 << SLOT_BITS), np.float32)
    row = np.repeat(np.arange(rows, dtype=np.int64) << SLOT_BITS, np.diff(chunk.bounds))
    sums, inverses = prefix_sums(chunk.data, fold_case=True)
    for n in ORDERS:
        if len(row) >= n:
            slots = (sums[n:] - sums[:-n]) * inverses[:-n] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)
            inside = row[n - 1:] == row[:len(row) - n + 1]
            found.ravel()[(slots.astype(np.int64) + row[:len(slots)])[inside]] = 1
    return found


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of every text and landmark over the geometric mean of
    their numbers of n-grams."""
    sizes = np.sqrt(np.maximum(texts.sum(1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(1), 1))[None]
    return (texts @ landmarks.T) / sizes


def evidence(values: np.ndarray, sizes: np.ndarray, usual_size: float) -> np.ndarray:
    """Outputs for a language, made comparable between texts of few and many
    n-grams: a short text can share only a small part of a landmark."""
    return values / np.sqrt(np.clip(sizes, 1, usual_size) / usual_size)


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def has_letter(chunk: Chunk) -> np.ndarray:
    folded = chunk.data | 0x20
    counts = np.concatenate([[0], np.cumsum((folded >= 0x61) & (folded <= 0x7A))])
    found = counts[chunk.bounds[1:]] > counts[chunk.bounds[:-1]]
    for row in np.flatnonzero(~found):
        text = chunk.data[chunk.bounds[row]:chunk.bounds[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(c.isalpha() for c in text)
    return found


def _presence_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1), rows=CHUNK_ROWS):
            bits = np.packbits(presence(chunk).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0)[chunk.first:chunk.first + len(bits)],
                                              pa.array([x.tobytes() for x in bits], pa.binary())], ["lang", "bits"])


def train_language_model(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", texts_per_language: int = 400, landmarks_per_language: int = 16,
                         ridge: float = 1e-3) -> LanguageModel | None:
    """Fit the classifier on a bounded sample: the `texts_per_language` rows of
    each language whose ids come first in a seeded order.  Only rows with a
    text, an id and a language that satisfy `learn_from` are used; the driver
    holds 2 KB for each.  Returns None where there is no such row.

    A language's least evidence is half of what all but a hundredth of its
    sampled texts reach when the fit leaves them out.  It is 0 where the sample
    has no texts besides the landmarks."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       (F.lit(True) if learn_from is None else learn_from).alias("learn"))
    rows = rows.where("learn and id is not null and lang is not null and length(text) > 0")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id", F.lit(11)), "id")
    picked = (rows.select("id", "lang").withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= texts_per_language).select(F.col("id").alias("picked"), "lang"))
    # A bounded number of ids for each language: no reason to shuffle all texts.
    sample = (rows.drop("lang").join(F.broadcast(picked), F.col("id") == F.col("picked")).select("lang", "text")
              .mapInArrow(_presence_bits, "lang string, bits binary").toPandas().sort_values(["lang", "bits"]))
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    bits = np.stack([np.frombuffer(x, np.uint8) for x in sample["bits"]])
    label = sample["lang"].to_numpy()
    marks = np.concatenate([np.flatnonzero(label == x)[:: max(1, (label == x).sum() // landmarks_per_language)] for x in languages])
    texts, landmarks = _unpacked(bits), _unpacked(bits[marks])
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    usable = values > 1e-6 * values.max()
    root = vectors[:, usable] / np.sqrt(values[usable])
    features = kernel(texts, landmarks) @ root
    wanted = (label[:, None] == np.array(languages)[None]).astype(float)
    # Languages weigh alike, however many texts the sample has of each.
    weight = (wanted / wanted.sum(0)).sum(1)[:, None]

    def fit(rows: np.ndarray) -> np.ndarray:
        x, y = features[rows], (wanted * weight)[rows]
        return np.linalg.solve(x.T @ (x * weight[rows]) + ridge * np.eye(x.shape[1]), x.T @ y)

    fold, unseen = np.arange(len(texts)) % 5, np.zeros(wanted.shape)
    for k in range(5):
        unseen[fold == k] = features[fold == k] @ fit(fold != k)
    sizes, usual_size = texts.sum(1), float(np.median(landmarks.sum(1)))
    judged = ~np.isin(np.arange(len(texts)), marks)
    least = np.zeros(len(languages))
    for k, name in enumerate(languages):
        if (own := judged & (label == name)).any():
            least[k] = max(0, np.quantile(evidence(unseen[own, k], sizes[own], usual_size), 0.01) / 2)
    return LanguageModel(languages, bits[marks], (root @ fit(fold >= 0)).astype(np.float32), usual_size, least)


def classify(texts: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language and score, from 0 to 1, of each text, and whether it has enough
    evidence for that language.  Without a model, any letter is enough."""
    names, scores, recognised = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
    landmarks = None if model is None else _unpacked(model.landmarks)
    for chunk in chunks(texts, rows=CHUNK_ROWS):
        known = has_letter(chunk)
        at = slice(chunk.first, chunk.first + len(known))
        recognised[at] = known
        if model is not None:
            found = presence(chunk)
            values = kernel(found, landmarks) @ model.weights
            best, most = values.argmax(1), values.max(1)
            names[at] = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
            scores[at] = np.where(known, most.clip(0, 1), 0)
            recognised[at] &= evidence(most, found.sum(1), model.usual_size) >= model.least[best]
    return names, scores, recognised


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `lang_pred` and `score` of every row of `docs`, from its whole
    text alone.  A null text, one without a letter, and every text where there
    was nothing to learn from, is `und` with score 0.  Null and repeated ids
    pass through; other columns are ignored."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, _ = classify(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Rows of `docs` whose text the model recognises as one of its languages,
    all columns unchanged.  Where there was nothing to learn from, every text
    with a letter stays."""
    at = docs.columns.index(text_col)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(classify(batch.column(at), model)[2]))
    return docs.mapInArrow(known, docs.schema)
