"""Near-duplicate documents by their shared word shingles.

Every document keeps the smallest hashes of its shingles, all from one hash
function (a bottom-k sketch). Inverted lists of the kept hashes give the pairs
that may be alike, the sketch of a pair's union estimates its similarity, and
pairs that may pass are checked on their full shingle sets.

Two things keep large groups cheap without losing a link. Equal shingle sets
count as one. And only the components of the links are asked for: each list
first proposes one member as the partner of all others, so that a group grows
together from a few pairs for each document. After that, short lists give the
pairs of their members that are still apart. Members of long lists are compared
in blocks, inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components, first_reachable
from rollcall.llm.text_arrays import flat_bytes, lower_ascii, mix, pieces, ragged, span_hashes, word_spans
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

WORDS = 5
#: Similarity of linked documents, in hundredths.
SIMILARITY = 75
SKETCH = 48
#: A pair needs this share of common hashes in its sketches. At similarity 0.75 the share is below it about once in 100,000 pairs.
SKETCH_SHARE = 0.45
#: Lists with more members than this don't give pairs; their members are compared in blocks.
SHORT_LIST = 100
#: Documents of a family that are compared at once, twice over.
BLOCK = 1000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order: runs of five words, or all words of a shorter text."""
    data, offsets = flat_bytes(texts)
    data = lower_ascii(data)
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for step in range(WORDS):
        rolled *= _STEP
        rolled += words[step : step + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= WORDS:
            yield np.unique(rolled[a : b - WORDS + 1])
        else:
            places = mix(np.arange(1, b - a + 1, dtype=np.uint64) + np.uint64(WORDS * (b - a)))
            yield mix(np.sum(words[a:b] * places, keepdims=True, dtype=np.uint64))[: b - a]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values))


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``print_a`` and ``print_b`` (equal for equal sets) and ``sketch`` of every document."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = list(shingle_sets(piece.column(1)))
            prints = [[int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (0x5BD1E995, 0x1B873593)]
            columns = [piece.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(p, pa.int64()) for p in prints), _lists([s[:SKETCH] for s in sets])]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "print_a", "print_b", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>"
    )


def full_sets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and all ``shingles`` of every document."""

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.record_batch([piece.column(0), _lists(list(shingle_sets(piece.column(1))))], names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(shingles, "doc_id long, shingles array<long>")


def inverted_lists(sketched: DataFrame) -> DataFrame:
    """``(value, doc_id)``: the hashes under which a document can meet all documents alike to it.

    A pair that shares t of its kept hashes shares one among all but the last
    t - 1 of them, in any order that is the same for all documents. With the
    rarest first, common phrases seldom make a list, and a document with many
    hashes of its own makes none.
    """
    postings = sketched.select("doc_id", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = postings.join(shared, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held"))
    size = F.size("sketch")
    needed = F.greatest(F.lit(1), F.floor(size * SKETCH_SHARE))
    usable = F.greatest(F.lit(0), F.size("held") - needed + 1).cast("int")
    return (
        sketched.select("doc_id", "sketch").join(held, "doc_id")
        .select("doc_id", F.explode(F.slice("held", F.lit(1), usable)["value"]).alias("value"))
    )


def pairs_still_apart(lists: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that share a list, lie in different components and are close enough in size to be linked.

    ``documents`` has ``doc_id``, ``n_shingles`` and ``component``.
    """
    members = lists.join(documents, "doc_id").select("value", "doc_id", "n_shingles", "component")
    pairs = members.toDF("value", "a", "size_a", "component_a").join(members.toDF("value", "b", "size_b", "component_b"), "value")
    close = 100 * F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b")
    return pairs.where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & close).select("a", "b").distinct()


def alike_by_sketch(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose union's sketch holds enough hashes of both."""
    of = sketched.select("doc_id", "sketch")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return (
        pairs.join(of.toDF("a", "sketch_a"), "a").join(of.toDF("b", "sketch_b"), "b")
        .where(both >= F.size(union) * SKETCH_SHARE).select("a", "b")
    )


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have at least the required similarity."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .where(100 * common >= SIMILARITY * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")
    )


def links_between(sizes: np.ndarray, values: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets from different components. ``values`` has the sets' members one after another."""
    many = len(sizes)
    owner = np.repeat(np.arange(many), sizes)
    order = np.argsort(values, kind="stable")
    owner, ranked = owner[order], values[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    count = np.diff(first, append=len(ranked))
    common = np.zeros((many, many), np.float32)
    for holders in range(2, 9):  # rare values: add up their pairs
        places = first[count == holders]
        for a in range(holders):
            for b in range(a):
                np.add.at(common, (owner[places + a], owner[places + b]), 1)
    common += common.T
    places, holders = first[count > 8], count[count > 8]
    for at in range(0, len(places), 2048):  # frequent ones: multiply matrices of who holds what
        start, size = places[at : at + 2048], holders[at : at + 2048]
        holds = np.zeros((many, len(start)), np.float32)
        holds[owner[ragged(start, size)], np.repeat(np.arange(len(start)), size)] = 1
        common += holds @ holds.T
    alike = 100 * common >= SIMILARITY * (sizes[:, None] + sizes - common)
    return np.nonzero(alike & (component[:, None] < component))


def links_within_families(families: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all similar documents of a family which aren't in one component yet.

    ``families`` has ``family``, ``doc_id``, ``component`` and ``shingles``.
    Large families are compared block by block. Only links leave a task.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            pair, ids, component = (table[c].to_numpy() for c in ("pair", "doc_id", "component"))
            edges = np.append(np.flatnonzero(np.append(True, pair[1:] != pair[:-1])), len(pair))
            lists = table["shingles"].chunk(0)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                left, right = links_between(np.diff(ends[a : b + 1]), values[ends[a] : ends[b]], component[a:b])
                first = first_reachable(b - a, left, right)
                linked = np.flatnonzero(first < np.arange(b - a))
                found.append((ids[a:b][first[linked]], ids[a:b][linked]))
            return pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > 2 * BLOCK:
                table = pa.Table.from_batches(held)
                pair = table["pair"].to_numpy()
                whole = int(np.searchsorted(pair, pair[-1]))
                if whole:
                    yield compared(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield compared(pa.Table.from_batches(held))

    sizes = families.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn("other", other)
    pair = F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other"))
    dealt = paired.select(pair.alias("pair"), "doc_id", "component", "shingles").repartition("pair").sortWithinPartitions("pair")
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document (columns ``doc_id``, ``text``).

    The component is the smallest id reachable through links; a document is
    kept if that is its own. NULL, empty and blank texts have no shingles and
    stand alone. Rows without an id have no component and are kept; rows that
    repeat an id are taken for copies of one document.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    workspace = Workspace(documents.sparkSession)
    sketched = workspace.store(sketches(documents))

    prints = ["print_a", "print_b", "n_shingles"]
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = workspace.store(filled.groupBy(*prints).agg(F.min("doc_id").alias("class_id")))
    first = filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    lists = workspace.store(inverted_lists(first))
    listed = workspace.store(lists.select("doc_id").distinct())
    candidates = workspace.store(first.select("doc_id", "n_shingles", "sketch").join(listed, "doc_id", "left_semi"))
    sets = workspace.store(full_sets(documents.join(listed, "doc_id", "left_semi").dropDuplicates(["doc_id"])))

    # One member of each list, drawn by a hash, is proposed as the partner of the others.
    partner = workspace.store(lists.groupBy("value").agg(F.min_by("doc_id", F.xxhash64("value", "doc_id")).alias("a"), F.count("*").alias("members")))
    proposed = lists.join(partner, "value").where("a != doc_id").groupBy("a", F.col("doc_id").alias("b"))
    proposed = workspace.store(proposed.agg(F.count("*").alias("times"), F.max("members").alias("members")))
    most_common = proposed.groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("a")).select("a", "b")

    links = workspace.store(verified(alike_by_sketch(most_common, candidates), sets))
    components = workspace.store(connected_components(links, workspace))
    placed = candidates.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = workspace.store(placed.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))

    short = lists.join(partner.where(F.col("members") <= SHORT_LIST).select("value"), "value", "left_semi")
    apart = verified(alike_by_sketch(pairs_still_apart(short, placed), candidates), sets)

    # Members of long lists that overlap, directly or through others, form a family.
    long = proposed.where(F.col("members") > SHORT_LIST).select("a", "b")
    families = workspace.store(connected_components(long, workspace)).toDF("doc_id", "family")
    within = links_within_families(families.join(placed, "doc_id").join(sets, "doc_id").select("family", "doc_id", "component", "shingles"))
    more = workspace.store(apart.unionByName(within))
    components = workspace.store(connected_components(more.unionByName(components.toDF("a", "b")), workspace))

    named = sketched.join(classes, prints, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("id"))
    component = F.coalesce("component", "id")
    return named.join(components, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: see ``near_duplicates``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
