"""What each quality filter removes, alone and behind the others, in every order they could run.

A filter that runs late looks harmless because earlier ones took its documents.
The audit keeps, for every part of the corpus, a sorted posting list of the
documents that fail each filter. What a filter removes behind a set of others is
its list without theirs, found by galloping merges. These counts of one range of
ids add up over the ranges, so no list of the whole corpus is ever made.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.text_arrays import pieces
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
#: The bytes of a character after its first.
LATER_BYTES = bytes(range(0x80, 0xC0))
COUNTS = ["kept", "removed", "redundant", "good_lost", "toxic_lost"]


def text_failures(text: bytes) -> tuple[bool, ...]:
    """Which of the filters on single texts a UTF-8 text fails.

    ``A``: under 50 words. ``B``: under 65 percent of the words differ. ``C``:
    over 5 percent of the characters are capital letters A to Z. ``D``: holds
    one of ``#$%&*|``.
    """
    words = text.split()  # of bytes: cut at blanks and the control characters 9 to 13 alone
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * len(text.translate(None, LATER_BYTES)),
        len(text.translate(None, MARKS)) < len(text),
    )


def judge_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``part``, the filters on single texts and the text's SHA-256 in place of the text."""
    for batch in pieces(batches, "text"):
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        failed = [pa.array(column) for column in zip(*map(text_failures, texts), strict=True)]
        prints = pa.array([sha256(text).digest() for text in texts], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("part"), *failed, prints], names=["doc_id", "part", *FILTERS[:4], "print"])


def gallop(entries: Sequence[int], value: int, start: int) -> int:
    """The first place from ``start`` on whose entry isn't below ``value``, found by steps that double."""
    step, end = 1, len(entries)
    while start + step < end and entries[start + step] < value:
        step *= 2
    return bisect_left(entries, value, start + step // 2 if step > 1 else start, min(start + step + 1, end))


def without(entries: Sequence[int], others: Sequence[Sequence[int]]) -> list[int]:
    """The entries that none of the other lists holds; all lists are sorted, and whole runs are taken at once."""
    left: list[int] = []
    heads, place = [0] * len(others), 0
    while place < len(entries):
        here, next_taken = entries[place], None
        for k, other in enumerate(others):
            heads[k] = gallop(other, here, heads[k])
            if heads[k] < len(other) and (next_taken is None or other[heads[k]] < next_taken):
                next_taken = other[heads[k]]
        end = len(entries) if next_taken is None else gallop(entries, next_taken, place)
        left.extend(entries[place:end])
        place = end + (end < len(entries) and entries[end] == next_taken)
    return left


def audit_range(lists: Sequence[Sequence[int]], size: int, good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """``filter``, ``earlier`` and the ``COUNTS`` for each filter behind every set of other filters.

    ``lists`` holds the documents (0 to ``size`` - 1) that fail each filter,
    ``good`` and ``toxic`` mark documents by their labels.
    """
    taken = {"": 0}
    for n in range(len(lists)):
        for earlier in combinations(range(len(lists)), n):
            names = "".join(FILTERS[k] for k in earlier)
            for k in sorted(set(range(len(lists))) - set(earlier)):
                removed = np.array(without(lists[k], [lists[j] for j in earlier]), np.int64)
                both = taken[names] + len(removed)
                taken["".join(sorted(names + FILTERS[k]))] = both
                yield FILTERS[k], names, size - both, len(removed), len(lists[k]) - len(removed), int(good[removed].sum()), int(toxic[removed].sum())


def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit each batch, a range of documents in order of their ids, part by part."""
    names = ["part", "filter", "earlier", *COUNTS]
    for batch in batches:
        parts = pc.dictionary_encode(batch.column("part"))
        code = parts.indices.to_numpy(zero_copy_only=False)
        marks = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in (*FILTERS, "good", "toxic")}
        rows: list[tuple] = []
        for k, part in enumerate(parts.dictionary.to_pylist()):
            inside = np.flatnonzero(code == k)
            lists = [np.flatnonzero(marks[name][inside]).tolist() for name in FILTERS]
            rows += [(part, *row) for row in audit_range(lists, len(inside), marks["good"][inside], marks["toxic"][inside])]
        if rows:
            yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names=names)


def filter_failures(documents: DataFrame, labels: DataFrame, workspace: Workspace) -> DataFrame:
    """``doc_id``, ``part`` (the source), a boolean for each filter, ``good`` and ``toxic``, for every document.

    Filter ``E`` fails each document whose text a document with a smaller id
    has. The smallest id of every text is joined back by that id, so a text
    with very many copies isn't gathered in one place.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, print binary"
    facts = workspace.store(texts.mapInArrow(judge_texts, judged))
    firsts = facts.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return facts.join(firsts, ["doc_id", "print"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", *FILTERS[:4], copy.alias("E"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the five filters and step: documents kept, removed, and lost by the filter at that step.

    ``documents`` has ``doc_id``, ``text`` and ``source`` (NULL: the part ``''``),
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; other columns are
    ignored. NULL texts count as empty. Every row counts, also one that repeats a
    ``doc_id``; such rows aren't copies of each other, and neither are rows
    without an id. Without documents there are no rows. Returns ``part``,
    ``filter_order``, ``step``, the counts ``kept``, ``removed``, ``redundant``
    (failing, but removed before), ``unique_fails``, ``good_lost``,
    ``toxic_lost``, and ``shapley`` (removed by the filter, over all orders).
    """
    spark = documents.sparkSession
    workspace = Workspace(spark)
    failures = workspace.store(filter_failures(documents, labels, workspace))
    ranges = failures.repartitionByRange("doc_id", F.xxhash64(*failures.columns)).sortWithinPartitions("doc_id")
    schema = "part string, filter string, earlier string, " + ", ".join(f"{c} long" for c in COUNTS)
    counts = workspace.store(
        ranges.drop("doc_id").mapInArrow(audit_batches, schema).groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in COUNTS])
    )
    steps = [
        ("".join(order), k + 1, name, "".join(sorted(order[:k])))
        for order in permutations(FILTERS)
        for k, name in enumerate(order)
    ]
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter string, earlier string")
    alone = counts.where(F.length("earlier") == len(FILTERS) - 1).select("part", "filter", F.col("removed").alias("unique_fails"))
    found = counts.join(F.broadcast(orders), ["filter", "earlier"]).join(alone, ["part", "filter"])
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley.alias("shapley")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters over all documents (see ``audit_filters``)."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
