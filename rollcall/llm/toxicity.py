"""Toxicity scores from a subword model.

A word is the average of the embeddings of its character n-grams, and a linear
softmax over that average tells how likely the word is abusive. A misspelt or
inflected word shares most n-grams with the words seen in training, and so
their vectors. A document is toxic if any of its words is, so a few insults in
a very long text still count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import pieces, word_ngrams
from rollcall.sources.tables import read_table

NGRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
#: Every word also holds this many n-grams without a vector, so that very short words need strong evidence.
BLANK_NGRAMS = 4
#: At most about this many labelled documents of each class are used to fit the model.
SAMPLE_PER_CLASS = 2000
#: Bytes of text from which training takes n-grams at once; this bounds the driver's memory.
TRAINING_BYTES = 1 << 19


@dataclass(frozen=True)
class SubwordModel:
    """The trained embeddings folded with the softmax: the log-odds that each n-gram adds."""

    log_odds: np.ndarray
    bias: float

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of every word, and the index of its text."""
        text_of_word, word, grams = word_ngrams(texts, NGRAM_SIZES, len(self.log_odds))
        total = np.zeros(len(text_of_word))
        count = np.zeros(len(text_of_word))
        for at, bucket in grams:
            total += np.bincount(word[at], self.log_odds[bucket], len(total))
            count += np.bincount(word[at], minlength=len(total))
        return total / (count + BLANK_NGRAMS) + self.bias, text_of_word

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability that its most suspicious word is toxic; 0 without words."""
        odds, text = self.word_scores(texts)
        scores = np.zeros(len(texts))
        if len(text):
            firsts = np.flatnonzero(np.diff(text, prepend=-1))
            scores[text[firsts]] = 1 / (1 + np.exp(-np.maximum.reduceat(odds, firsts)))
        return scores


def train_subword_model(texts: pa.Array, toxic: np.ndarray, passes: int = 60, rate: float = 0.5, seed: int = 7) -> SubwordModel:
    """Fit embeddings and softmax together, from labels of whole texts.

    A text counts as toxic with the probability that any of its words is
    (noisy or). Every pass takes one step of Adagrad on all texts, with both
    classes weighing the same.
    """
    # Equal words have equal n-grams: one of each is kept, with the texts that hold it.
    marks = np.random.default_rng(seed).random(BUCKETS)
    index: dict[float, int] = {}
    buckets, words, pairs, done = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros((2, 0), np.int64)], 0
    for piece in pieces([pa.record_batch([texts], names=["text"])], "text", TRAINING_BYTES):
        text_of_word, word, grams = word_ngrams(piece.column(0), NGRAM_SIZES, BUCKETS)
        found = [(bucket.astype(np.int32), word[at].astype(np.int32)) for at, bucket in grams]
        if len(text_of_word):
            bucket, of = (np.concatenate(x) for x in zip(*found, strict=True))
            prints, example, same = np.unique(np.bincount(of, marks[bucket], len(text_of_word)), return_index=True, return_inverse=True)
            before = len(index)
            number = np.array([index.setdefault(p, len(index)) for p in prints.tolist()])
            place = np.full(len(text_of_word), -1, np.int32)
            place[example[number >= before]] = number[number >= before]
            new = place[of] >= 0
            buckets.append(bucket[new])
            words.append(place[of[new]])
            pairs.append(np.unique(np.stack([text_of_word + done, number[same]]), axis=1))
        done += piece.num_rows
    kept, bucket, word = len(index), np.concatenate(buckets), np.concatenate(words)
    text, held = np.concatenate(pairs, axis=1)
    sizes = np.bincount(word, minlength=kept) + BLANK_NGRAMS

    toxic = toxic.astype(bool)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    direction = rng.normal(0, 1, DIMENSIONS)
    bias = -7.0
    seen_e, seen_d, seen_b = np.full(BUCKETS, 1e-12), 1e-12, 1e-12
    for _ in range(passes):
        folded = embedding @ direction
        odds = np.bincount(word, folded[bucket], kept) / sizes + bias
        clean = np.bincount(text, np.logaddexp(0, odds)[held], len(toxic))
        chance = 1 / (1 + np.exp(-odds))
        # d loss / d log-odds of a word: its own chance, less what a toxic text gives it the credit for.
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-9), 1.0) * weight
        slope = np.bincount(held, pull[text], kept) * chance
        by_bucket = np.bincount(bucket, (slope / sizes)[word], BUCKETS)
        grad_d = by_bucket @ embedding
        seen_e += by_bucket**2
        seen_d += grad_d @ grad_d
        seen_b += slope.sum() ** 2
        embedding -= rate * (by_bucket / np.sqrt(seen_e))[:, None] * direction / np.linalg.norm(direction)
        direction -= 0.1 * rate * grad_d / np.sqrt(seen_d)
        bias -= rate * slope.sum() / np.sqrt(seen_b)
    return SubwordModel((embedding @ direction).astype(np.float32), float(bias))


def sample_labelled(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> pd.DataFrame:
    """About ``per_class`` texts of each class (all, where there are fewer), picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with NULL in either are left out.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == k, F.lit(per_class / n)) for k, n in sizes.items()], F.lit(0.0))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toPandas()


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; NULL and empty texts score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.record_batch([piece.column(0), pa.array(shared.value.score(piece.column(1)))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out from training.

    The model learns from labelled documents whose ``crc32(doc_id) % 5`` isn't
    0. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.5).
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = sample_labelled(documents, labels.where(~held_out))
    model = train_subword_model(pa.array(sample["text"].tolist(), pa.string()), sample["toxic"].to_numpy())
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
