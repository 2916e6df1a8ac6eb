"""Token ids of a corpus in compressed, checksummed files.

A file is Parquet, so that Spark commits, splits and recovers it like any other
table. Each row is a segment of consecutive documents: their ids and lengths,
the frequencies of the segment's token ids, and the range-coded blocks with a
CRC-32 each. Documents lie in ascending order of ``doc_id`` through all files.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.range_coder import decode_blocks, encode_blocks, frequencies
from rollcall.llm.text_arrays import WordCache, flat_bytes, is_space, pieces
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

#: Put after every document.
END_ID = 2
#: A segment ends once it has so many ids. Coding costs the less for each id, the more blocks lie side by side.
SEGMENT_IDS = 6_000_000
SCHEMA = """part int, segment int, n_ids long, doc_ids array<long>, lengths array<int>,
    distinct array<int>, weights array<int>, codes array<binary>, checksums array<long>"""


LETTER, DIGIT, MARK, APOSTROPHE, LINE_END = 1, 2, 3, 4, 5
#: The kind of each ASCII character that isn't a blank or a control character, and of the line end.
KINDS = np.zeros(256, np.int8)
KINDS[33:127] = MARK
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
KINDS[39] = APOSTROPHE
KINDS[10] = LINE_END
#: The bytes that begin no white space. Some characters that begin with the four named here are white space.
VISIBLE = ~is_space(np.arange(256))
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def cuts(data: np.ndarray) -> np.ndarray:
    """The bytes before which a byte-level tokenizer always cuts, whatever else the text holds.

    These are a blank before a character that isn't white space, a change
    between letters, digits and marks, and both sides of a single line end. An
    apostrophe joins marks before it and letters after it, so neither is cut.
    """
    kind = KINDS[data]
    # Accented letters, U+00C0 to U+00FF but for the signs of multiplication and division.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[accented] = kind[accented + 1] = LETTER
    before, after = kind[:-1], kind[1:]
    change = (before > 0) & (after > 0) & (before != after) & (before != APOSTROPHE) & ~((before == MARK) & (after == APOSTROPHE))
    alone = np.zeros(len(change), bool)
    alone[1:] = (kind[:-2] > 0) & (kind[:-2] != LINE_END)
    change &= (before != LINE_END) | alone
    change |= (before == APOSTROPHE) & (after == LINE_END)
    begins = np.zeros(len(data), bool)
    begins[1:] = change
    begins[:-1] |= (data[:-1] == 32) & VISIBLE[data[1:]]
    return begins


class ByteTokenizer:
    """A byte-level BPE tokenizer of the tokenizers library, asked once for each distinct word.

    Texts are cut where the tokenizer cuts in any case (see ``cuts``), so that a
    word is the same word with and without a comma after it. Added tokens, such
    as ``<|endoftext|>``, reach across these cuts: texts that hold one are given
    to the tokenizer whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordCache(limit=1_000_000)

    def holds_added_token(self, texts: pa.Array) -> np.ndarray:
        """Which texts contain the characters of an added token."""
        found = np.zeros(len(texts), bool)
        for content in self.added:
            found |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``END_ID`` after it, and the texts' numbers of ids."""
        whole = np.flatnonzero(self.holds_added_token(texts))
        asked = [self.tokenizer.encode(texts[int(k)].as_py(), add_special_tokens=False).ids for k in whole]
        if len(whole):
            texts = pc.if_else(pa.array(np.isin(np.arange(len(texts)), whole)), "", texts)
        data, offsets = flat_bytes(texts)
        begins = np.append(cuts(data), True)
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])

        def make(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = [data[a : a + n].tobytes().decode() for a, n in zip(first, length, strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.fromiter((i for ids in found for i in ids), np.int32), np.array([len(ids) for ids in found], np.int64)

        ids, sizes = self.words.ids_of(data, starts, make) if len(starts) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        lengths = np.diff(ends)
        if len(whole):
            lengths[whole] = [len(found) for found in asked]
            ids = np.insert(ids, np.repeat(ends[whole], lengths[whole]), np.concatenate(asked))
        return np.insert(ids, np.cumsum(lengths), END_ID), lengths + 1


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> ByteTokenizer:
    """The tokenizer of a Python worker, which keeps the words it has met from one task to the next."""
    return ByteTokenizer(definition)


def segments(encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Consecutive runs of documents (their ids, token ids and lengths) put together until they have ``SEGMENT_IDS``."""
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, ids, lengths = zip(*held, strict=True)
        held.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    for run in encoded:
        held.append(run)
        if sum(len(ids) for _, ids, _ in held) >= SEGMENT_IDS:
            yield joined()
    if held:
        yield joined()


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode every text and write the files to a new folder; a NULL text counts as empty, a NULL ``doc_id`` sorts first."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = tokenizer_of(shared.value), TaskContext.get().partitionId()
        encoded = ((piece.column(0), *tokenizer.encode(piece.column(1))) for piece in pieces(batches, "text"))
        for segment, (doc_ids, ids, lengths) in enumerate(segments(encoded)):
            distinct, weights = frequencies(ids)
            codes = encode_blocks(ids, distinct, weights)
            row = {
                "part": part, "segment": segment, "n_ids": len(ids), "doc_ids": doc_ids.to_pylist(), "lengths": lengths,
                "distinct": distinct, "weights": weights, "codes": codes, "checksums": [crc32(code) for code in codes],
            }
            yield pa.RecordBatch.from_pylist([row], schema=FILE_SCHEMA)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "none").parquet(path)


FILE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))]
    + [("distinct", pa.list_(pa.int32())), ("weights", pa.list_(pa.int32())), ("codes", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))]
)


def decode_segment(row: dict) -> np.ndarray:
    """The token ids of one segment; raises ``ValueError`` if a block's checksum is wrong."""
    for number, (code, checksum) in enumerate(zip(row["codes"], row["checksums"], strict=True)):
        if crc32(code) != checksum:
            raise ValueError(f"block {number} of segment {row['part']}/{row['segment']} is damaged")
    return decode_blocks(row["codes"], np.array(row["distinct"]), np.array(row["weights"]))[: row["n_ids"]]


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` of every document.

    With ``digest``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) takes the place of ``ids``.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    content = pa.field("ids_crc32", pa.int64()) if digest else pa.field("ids", pa.list_(pa.int32()))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, n = decode_segment(row), len(row["doc_ids"])
                ends = np.cumsum([0, *row["lengths"]])
                if digest:
                    plain = ids.astype("<u4")
                    values = pa.array([crc32(plain[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
                else:
                    values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                place = [pa.array([row[c]] * n, pa.int32()) for c in ("part", "segment")]
                yield pa.record_batch(
                    [*place, pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(row["lengths"], pa.int64()), values],
                    names=["part", "segment", "doc_id", "inner", "n_tokens", content.name],
                )

    kind = "long" if digest else "array<int>"
    rows = files.mapInArrow(decode, f"part int, segment int, doc_id long, inner long, n_tokens long, {content.name} {kind}")
    # Two running sums, over the parts and within each, so that no task orders all segments.
    sizes = files.select("part", "segment", "n_ids")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.sum("n").over(earlier.orderBy("part")).alias("before"))
    inside = sizes.withColumn("within", F.sum("n_ids").over(earlier.partitionBy("part").orderBy("segment")))
    starts = inside.join(parts, "part").select("part", "segment", (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("first"))
    return rows.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", content.name)


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of all documents and report every document as read back from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names, unless another path is given.
    """
    path = f"{Workspace(spark).path}/tokens"
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path, path)
    return read_token_files(spark, path, digest=True)
