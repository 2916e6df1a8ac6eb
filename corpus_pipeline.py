"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last adds their token ids. ``run`` writes
every stage's result to shared storage and reads it back for the next one, so
a lost executor never sends the work back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.language import UNDETERMINED, fit_languages, predict_languages
from rollcall.llm.minhash import near_duplicates
from rollcall.llm.mixing import mix_documents
from rollcall.llm.repeats import remove_repeats
from rollcall.llm.sentencepiece_bpe import encode_and_decode, model_in
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

#: A document whose language is less certain than this is rejected.
LEAST_CERTAINTY = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts without letters or without a clear language; a missing ``lang`` is filled in."""
    predicted = predict_languages(docs, fit_languages(docs))
    known = predicted.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_row_for_each_id(docs: DataFrame) -> DataFrame:
    """Reduce rows that repeat a ``doc_id`` to one, the same in every run and with a text if any has one; rows without an id stay.

    Only the rows of repeated ids are grouped, so other texts aren't moved.
    """
    counts = docs.where("doc_id is not null").groupBy("doc_id").count()
    repeated = Workspace(docs.sparkSession).store(counts.where("count > 1").select("doc_id"))
    row = F.struct("text", *[c for c in docs.columns if c != "text"])
    one = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(one).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of the document with the smallest id of every near-duplicate group."""
    docs = one_row_for_each_id(docs)
    surplus = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; every document stays."""
    text = F.col("kept").cast("string")
    return remove_repeats(docs, whole_characters=True).withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target shares of the tokens."""
    return mix_documents(docs).where("drawn").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; ``text`` becomes what the ids decode to."""
    encoded = encode_and_decode(docs, model_in())
    return encoded.withColumn("text", F.col("decoded")).select(*docs.columns, F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", draw_mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs
