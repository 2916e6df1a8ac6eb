"""Near-duplicate embeddings by sorted projection passes.

In each pass the vectors of a label, less their mean, are ordered by the signs
of random projections, strung together to one number, and every vector is
compared with a window of its successors. Verified pairs from all passes are
united to components. How many true pairs these hold is measured on a sample
of vectors that are compared with their whole label; while it is too few, more
passes follow with twice the window, at last the whole label. All links lie within a component, so a last step compares the
members of each component with each other, in blocks, and only counts: dense
groups get all their links although a window shows each vector just a few.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components, first_reachable
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

COSINE = 0.93
WINDOW = 512
#: Passes are added until this share of the sampled vectors' pairs is found.
RECALL = 0.995
#: Vectors that are compared with their whole label to measure that share.
QUERIES = 2000
#: Members of a component that are compared at once.
BLOCK = 2000
BITS = 32


def passes_needed(largest: int) -> int:
    """Passes to begin with for the given number of vectors of one label, enough if these are spread evenly."""
    agree = 1 - math.acos(COSINE) / math.pi
    found = agree ** max(1.0, math.log2(max(largest, 1) / WINDOW) + 1)
    return max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - found)))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the ``unit`` vector (of doubles), without rows that can't be compared."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Scaling by the largest component first keeps the squares within range.
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.when(largest > 0, F.transform("vector", lambda x: x / largest))
    sound = embeddings.where("vec_id is not null and label is not null").select("vec_id", "label", vector.alias("vector")).where(finite)
    return sound.select("vec_id", "label", scaled.alias("vector")).where("vector is not null").select(
        "vec_id", "label", F.transform("vector", lambda x: x / norm).alias("unit")
    )


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, which all have the same length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_centres(vectors: DataFrame, length: int) -> DataFrame:
    """``vectors`` with ``centre``, the mean of its family; zero for families that one window holds."""
    mean = F.array(*[F.avg(F.get("unit", F.lit(k))) for k in range(length)])
    centres = vectors.groupBy("family").agg(F.count("*").alias("n"), mean.alias("centre")).where(F.col("n") > WINDOW).drop("n")
    zero = F.array_repeat(F.lit(0.0), length)
    return vectors.join(F.broadcast(centres), "family", "left").withColumn("centre", F.coalesce("centre", zero))


def with_sort_keys(vectors: DataFrame, passes: int, seed: int = 11) -> DataFrame:
    """``vec_id``, ``family``, ``unit`` and ``keys``: for each pass, the signs of ``BITS`` random projections from the centre as one number."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = matrix(batch.column("unit")) - matrix(batch.column("centre"))
                planes = np.random.default_rng(seed).standard_normal((units.shape[1], passes * BITS))
                signs = (units @ planes > 0).reshape(len(units), passes, BITS)
                numbers = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                offsets = np.arange(0, passes * len(units) + 1, passes, dtype=np.int32)
                columns = [batch.column(c) for c in ("vec_id", "family", "unit")]
                yield pa.record_batch([*columns, pa.ListArray.from_arrays(offsets, numbers.ravel())], names=["vec_id", "family", "unit", "keys"])

    return vectors.mapInArrow(keys, "vec_id long, family long, unit array<double>, keys array<bigint>")


def joining_links(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the links in a matrix (places x the same and later places) that join the same places as all of them."""
    first, places = alike.argmax(axis=0), np.arange(alike.shape[1])
    linked = alike[first, places]
    left, right = first[linked], places[linked]
    root = first_reachable(len(places), left, right)
    more = np.nonzero(alike & (root[: len(alike), None] != root))
    return np.concatenate([left, more[0]]), np.concatenate([right, more[1]])


def window_links(ordered: DataFrame, window: int) -> DataFrame:
    """Links ``(a, b)`` that join all vectors found alike within a window of their successors."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, groups, units = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = matrix(batch.column("unit"))
            units = new if units is None else np.concatenate([units, new])
            ids = np.concatenate([ids, batch.column("vec_id").to_numpy()])
            groups = np.concatenate([groups, batch.column("family").to_numpy()])
            pairs = []
            for start in range(0, len(ids), WINDOW):
                near, far = slice(start, start + WINDOW), slice(start, start + WINDOW + window)
                alike = (units[near] @ units[far].T >= COSINE) & (groups[near, None] == groups[far])
                pairs.append(np.array(joining_links(alike)) + start)
            first = first_reachable(len(ids), *np.concatenate(pairs, axis=1))
            linked = np.flatnonzero(first < np.arange(len(ids)))
            yield pa.record_batch([ids[first[linked]], ids[linked]], names=["a", "b"])
            ids, groups, units = ids[-window:], groups[-window:], units[-window:]

    return ordered.mapInArrow(scan, "a long, b long")


def share_found(vectors: DataFrame, components: DataFrame) -> float:
    """The share of true pairs that lie within a component, as the mean over a sample of vectors that have any."""
    placed = vectors.select("vec_id", "family", "unit").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "vec_id"))
    sample = placed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(QUERIES).toArrow().combine_chunks()
    ids, groups, parts = (sample[c].to_numpy() for c in ("vec_id", "family", "component"))
    units = matrix(sample["unit"].chunk(0))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                own, family, part = (rows.column(c).to_numpy()[:, None] for c in ("vec_id", "family", "component"))
                alike = (matrix(rows.column("unit")) @ units.T >= COSINE) & (family == groups) & (own != ids)
                true += alike.sum(axis=0)
                found += (alike & (part == parts)).sum(axis=0)
        some = np.flatnonzero(true)
        yield pa.record_batch([ids[some], true[some], found[some]], names=["vec_id", "true", "found"])

    counts = placed.mapInArrow(compare, "vec_id long, true long, found long").groupBy("vec_id").agg((F.sum("found") / F.sum("true")).alias("share"))
    share = counts.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def find_components(vectors: DataFrame, length: int, workspace: Workspace) -> DataFrame:
    """``id`` and ``component`` of the linked vectors, which all have the given length."""
    largest = vectors.groupBy("family").count().agg(F.max("count")).first()[0]
    passes, window, seed = passes_needed(largest), WINDOW, 11
    links = vectors.sparkSession.createDataFrame([], "a long, b long")
    order = ["family", "key", "vec_id"]
    while True:
        keyed = workspace.store(with_sort_keys(with_centres(vectors, length), passes, seed))
        for number in range(passes):
            keys = keyed.withColumn("key", F.col("keys")[number]).select(*order, "unit")
            # Ranges end anywhere, so another pass has to find the pairs across an end.
            links = links.unionByName(window_links(keys.repartitionByRange(*order).sortWithinPartitions(*order), window))
        components = workspace.store(connected_components(workspace.store(links.distinct()), workspace))
        workspace.drop(keyed)
        if share_found(vectors, components) >= RECALL:
            return components
        links, window, seed = components.toDF("b", "a"), 2 * window, seed + 1


def count_links(members: DataFrame) -> DataFrame:
    """``vec_id`` and ``found``: the copies of all other vectors of its component that are alike."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def counted(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            units, ids, copies = matrix(table["unit"].chunk(0)), table["vec_id"].to_numpy(), table["copies"].to_numpy()
            pair, block, low, high = (table[c].to_numpy() for c in ("pair", "block", "low", "high"))
            edges = np.append(np.flatnonzero(np.append(True, pair[1:] != pair[:-1])), len(pair))
            found = np.zeros(len(ids), np.int64)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                alike = units[a:b] @ units[a:b].T >= COSINE
                if low[a] != high[a]:  # two blocks: each pair within a block belongs to that block's own group
                    alike &= block[a:b, None] != block[None, a:b]
                np.fill_diagonal(alike, False)
                found[a:b] = alike @ copies[a:b]
            return pa.record_batch([ids, found], names=["vec_id", "found"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > 2 * BLOCK:
                table = pa.Table.from_batches(held)
                pair = table["pair"].to_numpy()
                whole = int(np.searchsorted(pair, pair[-1]))
                if whole:
                    yield counted(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield counted(pa.Table.from_batches(held))

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).withColumn("other", other)
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    dealt = paired.withColumn("pair", F.xxhash64("component", "low", "high")).select("pair", "block", "low", "high", "vec_id", "copies", "unit")
    counts = dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(count, "vec_id long, found long")
    return counts.groupBy("vec_id").agg(F.sum("found").alias("found"))


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row (columns ``vec_id``, ``embedding``, ``label``).

    Vectors are linked if their labels are equal and their cosine is at least
    0.93. Rows with a NULL label or id, and vectors that are NULL, empty or
    zero or hold a NULL or non-finite component, link with nothing. Vectors of
    different lengths aren't compared. A vector is kept if its component, the
    smallest id reachable, is its own id.
    """
    workspace = Workspace(embeddings.sparkSession)
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    vectors = usable_vectors(embeddings).withColumns({"length": F.size("unit"), "family": F.xxhash64("label", F.size("unit"))})
    prints = ["family", "print", "second"]
    printed = workspace.store(vectors.withColumns({"print": F.xxhash64("unit"), "second": F.xxhash64(F.lit(1), "unit")}))
    # Equal vectors are compared once, and count as often as they occur.
    classes = printed.groupBy(*prints).agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    first = printed.dropDuplicates(["vec_id"]).join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id")
    classes = workspace.store(classes)
    first = workspace.store(first.select("vec_id", "family", "length", "copies", "unit"))

    components = embeddings.sparkSession.createDataFrame([], "id long, component long")
    for row in first.select("length").distinct().collect():
        same = first.where(F.col("length") == row["length"])
        components = components.unionByName(find_components(same, row["length"], workspace))
    members = first.join(components.withColumnRenamed("id", "vec_id"), "vec_id")
    counts = workspace.store(count_links(members))

    named = printed.select("vec_id", *prints).distinct().join(classes, prints).select("vec_id", "class_id", "copies")
    named = named.join(components.withColumnRenamed("id", "class_id"), "class_id", "left").join(counts.withColumnRenamed("vec_id", "class_id"), "class_id", "left")
    placed = embeddings.select("vec_id").join(named, "vec_id", "left")
    component = F.coalesce("component", "class_id", "vec_id")
    return placed.select(
        "vec_id", (F.coalesce("found", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: see ``near_duplicate_vectors``."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
