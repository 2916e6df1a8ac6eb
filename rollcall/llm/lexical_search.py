"""The documents that match a text best by its words, ranked as BM25 does, in whole numbers.

Scores are matrix products. The words of a block of items form a compact
vocabulary; how strongly each document speaks of them fills a dense tile, which
BLAS multiplies with the items' weights in double precision. The factors are kept
small enough for every partial sum to stay below 2**53, so the products are exact
and equal scores are real ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.text_arrays import pieces
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

#: Documents listed for each item.
TOP = 10
#: Terms times items of a block: what its weights fill in a task, 128 MB at 8 bytes each.
BLOCK_CELLS = 1 << 24
#: Documents scored at once, and terms in one product.
TILE_DOCUMENTS = 256
TILE_TERMS = 1 << 12
#: Impacts are below 2**20. With weights split at the same width, a product of 2**12 terms stays below 2**53.
PART_BITS = 20
NO_ID = np.iinfo(np.int64).max

#: ASCII letters and digits in lower case, bytes of other characters as they are, and a blank for all else.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


@dataclass
class ItemBlock:
    """Items searched together: their ids, the number of each term, and each item's terms with their counts."""

    item_ids: list
    vocabulary: dict[bytes, int]
    counts: list[dict[int, int]]

    def weights(self, term_weights: np.ndarray) -> np.ndarray:
        """Terms by items: what one unit of a term's impact adds to an item's score."""
        out = np.zeros((len(self.vocabulary), len(self.counts)), np.int64)
        for column, counts in enumerate(self.counts):
            rows = list(counts)
            out[rows, column] = term_weights[rows] * np.fromiter(counts.values(), np.int64, len(counts))
        return out


def item_blocks(items: DataFrame, limit: int) -> Iterator[ItemBlock]:
    """The distinct items in blocks of at most ``limit`` terms times items; an item above that is a block of its own."""
    block = ItemBlock([], {}, [])
    for row in items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().toLocalIterator():
        counts = Counter(terms_of(row["text"].encode()))
        if block.counts and len(block.vocabulary.keys() | counts.keys()) * (len(block.counts) + 1) > limit:
            yield block
            block = ItemBlock([], {}, [])
        block.item_ids.append(row["item_id"])
        block.counts.append({block.vocabulary.setdefault(term, len(block.vocabulary)): n for term, n in counts.items()})
    if block.counts:
        yield block


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` (all, with repeats), and the vocabulary's ``terms`` in each document with their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in pieces(batches, "text"):
            sizes, ends, found = [], [0], []
            for text in batch.column("text").cast(pa.large_binary()):
                terms = terms_of(text.as_py())
                sizes.append(len(terms))
                numbers = np.fromiter((known[t] for t in terms if t in known), np.int32)
                found.append(np.unique(numbers, return_counts=True))
                ends.append(ends[-1] + len(found[-1][0]))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(part).astype(np.int32))) for part in zip(*found, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def exact_product(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The product of two integer matrices, through BLAS in double precision without rounding."""
    total = np.zeros((impacts.shape[0], weights.shape[1]), np.int64)
    for start in range(0, impacts.shape[1], TILE_TERMS):
        tile, part, shift = impacts[:, start : start + TILE_TERMS].astype(np.float64), weights[start : start + TILE_TERMS], 0
        while part.any():
            total += (tile @ (part & ((1 << PART_BITS) - 1)).astype(np.float64)).astype(np.int64) << shift
            part, shift = part >> PART_BITS, shift + PART_BITS
    return total


def keep_best(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each item, equal ones by the smaller id."""
    order = np.lexsort((doc_id, -score, item))
    item, score, doc_id = item[order], score[order], doc_id[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return item[place < top], score[place < top], doc_id[place < top]


def rank_batches(batches: Iterable[pa.RecordBatch], weights: np.ndarray, n_documents: int, n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """``item`` (its number), ``score`` and ``doc_id`` of the best matches among all documents of a task."""
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_DOCUMENTS):
            tile = batch.slice(start, TILE_DOCUMENTS)
            terms, counts = (tile.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(tile.num_rows), tile.column("terms").value_lengths().to_numpy(zero_copy_only=False))
            length = 25 + 75 * tile.column("n_terms").to_numpy(zero_copy_only=False) * n_documents // max(1, n_terms)
            present, column = np.unique(terms, return_inverse=True)
            impacts = np.zeros((tile.num_rows, len(present)), np.int64)
            impacts[row, column] = 1_000_000_000 * counts // (1000 * counts + 8 * length[row])
            scores = exact_product(impacts, weights[present])
            # Only scores that reach the tile's own last place can be among the best; ties with it all stay.
            bar = np.partition(scores, -top, axis=0)[-top] if len(scores) > top else np.zeros(scores.shape[1], np.int64)
            at, item = np.nonzero(scores >= np.maximum(bar, 1))
            ids = tile.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            best = keep_best(*(np.concatenate(x) for x in zip(best, (item, scores[at, item], ids[at]), strict=True)), top)
    item, score, doc_id = best
    yield pa.record_batch([pa.array(item, pa.int32()), pa.array(score), pa.array(doc_id, mask=doc_id == NO_ID)], names=["item", "score", "doc_id"])


def search_block(documents: DataFrame, block: ItemBlock, top: int, workspace: Workspace) -> DataFrame:
    """The best matches of a block's items: ``item_id``, ``rank``, ``doc_id`` and ``score``."""
    spark = documents.sparkSession
    matched = workspace.store(count_terms(documents, block.vocabulary))
    n_documents, n_terms = matched.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(block.vocabulary))
    for term, n in matched.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    term_weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    shared = spark.sparkContext.broadcast(block.weights(term_weights))
    found = matched.mapInArrow(
        lambda batches: rank_batches(batches, shared.value, n_documents, n_terms, top), "item int, score long, doc_id long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(list(enumerate(block.item_ids)), "item int, item_id long")
    best = workspace.store(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    workspace.drop(matched)
    return best


def best_matches(documents: DataFrame, items: DataFrame, top: int = TOP, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """The ``top`` documents that match each item best, with scores above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Case matters only beyond A to Z. NULL
    texts have no terms: such documents are never listed, such items have no rows.
    Equal scores rank by the smaller ``doc_id``, rows without an id last. Every
    row of ``documents`` counts and ranks by itself, also one that repeats an id;
    an item stored twice is searched once. The items are searched in blocks of
    bounded size (``block_cells`` terms times items), each with one pass over all
    documents.
    """
    workspace = Workspace(documents.sparkSession)
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items, block_cells):
        found = found.unionByName(search_block(documents, block, top, workspace))
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item (see ``best_matches``)."""
    return best_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
