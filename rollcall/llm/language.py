"""Language identification with a sparse linear model over character n-grams.

The inverse document frequencies of the hashed n-grams come from all documents
that may be learned from. A multinomial logistic regression on TF-IDF values is
then fitted on a bounded sample, online, by following the regularised leader
with elastic-net penalties; most weights stay exactly 0. A temperature, fitted
on the part of the sample that training left out, turns scores into calibrated
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.text_arrays import pieces, word_ngrams
from rollcall.sources.tables import read_table

NGRAM_SIZES = (2, 3)
BUCKETS = 1 << 16
#: At most about this many documents, split evenly between the languages, are used to fit the weights.
SAMPLE_DOCUMENTS = 3000
#: Bytes of text from which training takes n-grams at once; this bounds the driver's memory.
TRAINING_BYTES = 1 << 19
#: Bytes of text from which a task takes n-grams at once; it needs about 60 times as many.
PIECE_BYTES = 1 << 20
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Weights (a row for each language), already multiplied by the n-grams' inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 for a text without letters."""
        text_of_word, word, grams = word_ngrams(texts, NGRAM_SIZES, BUCKETS)
        totals, count = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for at, bucket in grams:
            if len(at):
                text = text_of_word[word[at]]
                firsts = np.flatnonzero(np.diff(text, prepend=-1))
                count[text[firsts]] += np.diff(firsts, append=len(text))
                for k, row in enumerate(self.weights):
                    totals[k, text[firsts]] += np.add.reduceat(row[bucket], firsts)
        chances = softmax((totals / np.maximum(count, 1) + self.bias[:, None]).T / self.temperature)
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            lettered = np.zeros(len(texts), bool)
            chances = np.zeros((len(texts), 1))
        names = np.array([*self.languages, UNDETERMINED], object)
        return np.where(lettered, names[chances.argmax(1)], UNDETERMINED), np.where(lettered, chances.max(1), 0.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of each row's scores."""
    powers = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf)) if scores.shape[1] else scores
    return powers / powers.sum(1, keepdims=True)


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram bucket occurs, and the number of texts, over all rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts, mark = np.zeros(BUCKETS, np.int64), 0, np.zeros(BUCKETS, bool)
        for piece in pieces(batches, "text", PIECE_BYTES):
            text_of_word, word, grams = word_ngrams(piece.column(0), NGRAM_SIZES, BUCKETS)
            parts = [(np.searchsorted(text_of_word[word[at]], np.arange(piece.num_rows + 1)), bucket) for at, bucket in grams]
            for k in range(piece.num_rows):
                for ends, bucket in parts:
                    mark[bucket[ends[k] : ends[k + 1]]] = True
                found += mark
                mark[:] = False
            texts += piece.num_rows
        seen = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(seen, -1)), pa.array(np.append(found[seen], texts))], names=["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(BUCKETS, np.int64)
    kept = rows[rows["bucket"] >= 0]
    frequencies[kept["bucket"]] = kept["n"]
    return frequencies, int(rows.loc[rows["bucket"] < 0, "n"].sum())


def train_language_model(
    texts: pa.Array, languages: np.ndarray, idf: np.ndarray, passes: int = 2,
    rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7,
) -> LanguageModel:
    """Fit the regression on texts in random order; every fifth text only serves to fit the temperature."""
    names = sorted(set(languages))
    label = np.searchsorted(names, languages) if names else np.zeros(0, int)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for piece in pieces([pa.record_batch([texts], names=["text"])], "text", TRAINING_BYTES):
        text_of_word, word, grams = word_ngrams(piece.column(0), NGRAM_SIZES, BUCKETS)
        parts = [(np.searchsorted(text_of_word[word[at]], np.arange(piece.num_rows + 1)), bucket) for at, bucket in grams]
        for k in range(piece.num_rows):
            bucket, count = np.unique(np.concatenate([b[e[k] : e[k + 1]] for e, b in parts]), return_counts=True)
            rows.append((bucket.astype(np.int32), (count * idf[bucket] / max(1, count.sum())).astype(np.float32)))

    lead, squares = np.zeros((BUCKETS, len(names))), np.zeros((BUCKETS, len(names)))
    bias = np.zeros(len(names))

    def weights(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - l1, 0)
        return -shrunk / ((1e-3 + np.sqrt(squares)) / rate + l2)

    order = np.random.default_rng(seed).permutation(len(rows))
    held_back, learned = order[::5], np.setdiff1d(order, order[::5])
    for _ in range(passes):
        for k in np.random.default_rng(seed + 1).permutation(learned):
            bucket, value = rows[k]
            now = weights(lead[bucket], squares[bucket])
            error = softmax((value @ now + bias)[None])[0]
            error[label[k]] -= 1
            slope = value[:, None] * error
            grown = squares[bucket] + slope**2
            lead[bucket] += slope - (np.sqrt(grown) - np.sqrt(squares[bucket])) / rate * now
            squares[bucket] = grown
            bias -= 0.01 * error
    final = weights(lead, squares)
    scores = np.array([rows[k][1] @ final[rows[k][0]] + bias for k in held_back]).reshape(len(held_back), len(names))

    def loss(temperature: float) -> float:
        # One more text than there are may be wrong, so that a perfect sample doesn't make the model certain.
        chance = softmax(scores / temperature)[np.arange(len(held_back)), label[held_back]].clip(1e-12, 1 - 1e-12)
        return -np.log(chance).sum() - np.log1p(-chance).mean()

    temperature = min(np.geomspace(0.02, 20, 61), key=loss) if len(held_back) else 1.0
    return LanguageModel([str(n) for n in names], np.ascontiguousarray((final * idf[:, None]).T), bias, float(temperature))


def sample_by_language(documents: DataFrame, size: int = SAMPLE_DOCUMENTS) -> pd.DataFrame:
    """About ``size`` texts with their language, as many of each language where it has enough, picked by a hash of the id."""
    documents = documents.where("lang is not null and text is not null")
    sizes = documents.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(size).collect()
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], size / len(sizes) / row["count"])]) if sizes else None
    if share is None:
        return pd.DataFrame({"text": [], "lang": []})
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    return documents.where(drawn).select("text", "lang").toPandas()


def fit_languages(documents: DataFrame) -> LanguageModel:
    """A model of the languages in column ``lang`` of the documents; rows without a language or text don't take part."""
    documents = documents.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    frequencies, texts = document_frequencies(documents)
    sample = sample_by_language(documents)
    idf = np.log((1 + texts) / (1 + frequencies)) + 0.1
    return train_language_model(pa.array(sample["text"].tolist(), pa.string()), sample["lang"].to_numpy(), idf)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of the documents with ``lang_pred`` and ``score`` (0 to 1); columns of those names are replaced.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "score")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(piece.column(0)) for piece in pieces([batch.select(["text"])], "text", PIECE_BYTES)]
            names, scores = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [])
            added = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(predict, schema)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a third of the ids is held out from training.

    The model learns from documents whose ``crc32(doc_id) % 3`` isn't 1.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(documents.where(~held_out))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
