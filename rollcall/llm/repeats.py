"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes has an anchor, the smallest hash of its short
byte runs, so equal windows have equal anchors wherever they stand. Spark
brings the stretches of text around each repeated anchor together. A task
orders the suffixes there in an enhanced suffix array and scans its common
prefixes with a stack: each interval of the array is a repeated string with all
its occurrences, and it is maximal if they differ in the byte before. The
maximal repeats of at least ``length`` bytes cover exactly the bytes to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import flat_bytes, mix, pieces, ragged
from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

LENGTH = 200
#: Bytes of the runs whose smallest hash is a window's anchor.
ANCHOR = 32
#: Stretches with one anchor that are compared at once; more are compared block by block.
BLOCK = 20_000
#: Bytes of stretches for which one suffix array is built; a task needs about 50 times as many.
CHUNK_BYTES = 2 << 20
#: Bytes of text that are searched for anchors at once; a task needs about 40 times as many.
PIECE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(_STEP, exponent, 1 << 64))


def run_hashes(data: np.ndarray, sizes: Iterable[int]) -> dict[int, np.ndarray]:
    """Hashes of all byte runs of the given sizes (powers of two), by their first byte."""
    sizes, found, now, size = set(sizes), {}, _LETTERS[data], 1
    while True:
        if size in sizes:
            found[size] = now
        if size >= max(sizes):
            return found
        now = now[: max(0, len(now) - size)] * _power(size) + now[size:]
        size *= 2


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: hashes of the anchor and of all their bytes, the first and the last window's start."""
    width = LENGTH - ANCHOR + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed = run_hashes(data, [ANCHOR, 128])
    hashes = hashed[ANCHOR]
    hashes = hashes ^ (hashes >> np.uint64(31))
    least, size = hashes, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(hashes) - width + 1], least[width - size :][: len(hashes) - width + 1])

    valid = np.zeros(len(least) + 1, np.int8)
    long = offsets[1:] - offsets[:-1] >= LENGTH
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - LENGTH + 1, -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(fresh & valid)
    closes = np.append(valid[:-1] & ~valid[1:], valid[-1:])
    stops = np.flatnonzero(valid & (np.append(fresh[1:], True) | closes))
    # Three runs of 128 bytes cover the bytes of any run of windows.
    ends = stops + LENGTH - 128
    whole = mix(hashed[128][starts] + mix(hashed[128][(starts + ends) // 2] + mix(hashed[128][ends] + (stops - starts).astype(np.uint64))))
    return least[starts], whole, starts, stops


def anchors(documents: DataFrame) -> DataFrame:
    """``doc_id`` and, for each run of windows, ``value``, ``whole``, ``start`` and ``stop``, of texts of ``LENGTH`` bytes or more."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            data, offsets = flat_bytes(piece.column(1))
            value, whole, start, stop = anchored_runs(data, offsets)
            text = np.searchsorted(offsets, start, side="right") - 1
            columns = [value.view(np.int64), whole.view(np.int64), start - offsets[text], stop - offsets[text]]
            yield pa.record_batch([piece.column(0).take(pa.array(text)), *map(pa.array, columns)], names=["doc_id", "value", "whole", "start", "stop"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, value long, whole long, start long, stop long")


def maximal_repeats(suffixes: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Length and members of every maximal repeat of at least ``LENGTH`` bytes.

    ``suffixes`` has a row of bytes for each suffix, of which ``lengths`` count;
    ``before`` is the byte in front of it, or a negative number if none is known.
    """
    if len(suffixes) < 2:
        return
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    ranked, size, left = suffixes[order], lengths[order], before[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(1), differ.argmax(1), suffixes.shape[1])
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    varied = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0) | (left[:-1] < 0))])
    stack: list[tuple[int, int]] = []
    for place, shared in enumerate([*np.where(common >= LENGTH, common, 0).tolist(), 0]):
        first = place
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            if varied[place] > varied[first]:
                yield length, order[first : place + 1]
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeated_spans(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch, first byte and end of spans that cover all windows found twice in stretches of one group."""
    sizes = offsets[1:] - offsets[:-1]
    windows = np.maximum(sizes - LENGTH + 1, 0)
    stretch = np.repeat(np.arange(len(sizes)), windows)
    start = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows) + offsets[stretch]
    none = np.zeros(0, np.int64)
    if len(start) < 2:
        return none, none, none
    runs = run_hashes(data, [8, 64, 128])
    hashes = runs[128][start] * _power(72) + runs[64][start + 128] * _power(8) + runs[8][start + 192]
    hashes = mix(hashes + mix(group.view(np.uint64))[stretch])
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    inner = start != offsets[stretch]
    before = np.where(inner, data[start - 1].astype(np.int16), np.int16(-1))[order]
    low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
    count = np.diff(first, append=len(order))
    chosen = np.repeat((count > 1) & ((low < 0) | (low != high)), count)
    chosen = np.sort(order[chosen])
    if not len(chosen):
        return none, none, none
    of, at = stretch[chosen], start[chosen]
    lengths = offsets[of + 1] - at
    wide = int(lengths.max())
    padded = np.concatenate([data, np.zeros(wide, np.uint8)])
    suffixes = np.empty((len(at), 8 + wide), np.uint8)
    suffixes[:, :8] = group[of].astype(">i8").view(np.uint8).reshape(-1, 8)
    suffixes[:, 8:] = np.lib.stride_tricks.sliding_window_view(padded, wide)[at]
    suffixes[:, 8:][np.arange(wide) >= lengths[:, None]] = 0
    covered = np.zeros(len(at), np.int64)
    for length, members in maximal_repeats(suffixes, lengths + 8, before_bytes(data, at, offsets[of])):
        covered[members] = np.maximum(covered[members], length - 8)
    found = covered >= LENGTH
    return of[found], (at - offsets[of])[found], (at - offsets[of] + covered)[found]


def before_bytes(data: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The byte in front of each place, or -1 at the first byte of its stretch."""
    return np.where(at > first, data[at - 1].astype(np.int16), np.int16(-1))


def stretches(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """The runs (``doc_id``, ``value``, ``whole``, ``copies``, ``start``, ``stop``) with the bytes that their windows span as ``stretch``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = flat_bytes(piece.column(0))
            lists = piece.column(1)
            text = np.repeat(np.arange(piece.num_rows), np.diff(lists.offsets.to_numpy()))
            value, whole, copies, start, stop = (x.to_numpy() for x in lists.flatten().flatten())
            begin = np.minimum(offsets[text] + start, offsets[text + 1])
            size = np.minimum(offsets[text] + stop + LENGTH, offsets[text + 1]) - begin
            ends = np.cumsum(np.concatenate([[0], size]))
            stretch = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[ragged(begin, size)])])
            columns = [pa.array(value), pa.array(whole), pa.array(copies), stretch]
            for at in range(0, len(size), 20_000):
                yield pa.record_batch([c.slice(at, 20_000) for c in columns], names=["value", "whole", "copies", "stretch"])

    of_document = runs.groupBy("doc_id").agg(F.collect_list(F.struct("value", "whole", "copies", "start", "stop")).alias("runs"))
    joined = documents.join(of_document, "doc_id").select("text", "runs")
    return joined.mapInArrow(cut, "value long, whole long, copies long, stretch binary")


def find_spans(cut: DataFrame) -> DataFrame:
    """``value``, ``whole``, ``begin`` and ``end`` of the repeated strings in stretches (with ``blocks``) of equal anchors.

    A stretch with two copies is put into the suffix array twice.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(table: pa.Table) -> pa.RecordBatch:
            table = table.take(pa.array(np.repeat(np.arange(table.num_rows), table["copies"].to_numpy()))).combine_chunks()
            data, offsets = flat_bytes(table["stretch"].chunk(0))
            which, begin, end = repeated_spans(data, offsets, table["group"].to_numpy())
            columns = [table[c].to_numpy()[which] for c in ("value", "whole")]
            return pa.record_batch([*columns, begin, end], names=["value", "whole", "begin", "end"])

        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            waiting.append(batch)
            held += batch.nbytes
            if held > CHUNK_BYTES:
                table = pa.Table.from_batches(waiting)
                group = table["group"].to_numpy()
                whole = int(np.searchsorted(group, group[-1]))
                if whole:
                    yield spans(table.slice(0, whole))
                    waiting = table.slice(whole).combine_chunks().to_batches()
                    held = sum(b.nbytes for b in waiting)
        if sum(b.num_rows for b in waiting):
            yield spans(pa.Table.from_batches(waiting))

    # A group too large for one task is split in blocks, and every two blocks meet under a key of their own.
    block = F.pmod(F.xxhash64("whole"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = cut.withColumn("block", block).withColumn("other", other)
    group = F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other"))
    dealt = paired.select("value", "whole", "copies", "stretch", group.alias("group")).repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(scan, "value long, whole long, begin long, end long")


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """All columns of the documents, with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removes each byte of ``text`` covered by a string of 200 bytes that also
    starts anywhere else, in the same document or another. Columns of the added
    names are replaced. With ``whole_characters``, a character of which any byte
    is covered goes as a whole, so that the rest is valid UTF-8. NULL texts count as empty. Rows without a ``doc_id`` are
    left whole; a row that repeats another is a copy like any other, and all of
    it goes if it has 200 bytes.
    """
    workspace = Workspace(documents.sparkSession)
    marked_by = "_".join(["spans", *documents.columns])  # no column of the documents has this name
    documents = documents.drop("kept", "n_bytes", "n_removed", "n_spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    found = workspace.store(anchors(texts))
    repeated = found.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    runs = workspace.store(found.join(repeated, "value"))
    workspace.drop(found)
    # Runs of equal bytes are compared once, whatever their number.
    example = F.min(F.struct("doc_id", "start", "stop")).alias("example")
    distinct = workspace.store(runs.groupBy("value", "whole").agg(F.least(F.count("*"), F.lit(2)).alias("copies"), example).select("value", "whole", "copies", "example.*"))
    blocks = distinct.groupBy("value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    spans = workspace.store(find_spans(stretches(distinct, texts).join(blocks, "value")).distinct())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            names = piece.schema.names
            data, offsets = flat_bytes(piece.column("text"))
            kept, removed, runs_removed = [], [], []
            for k, spans in enumerate(piece.column(marked_by)):
                text = data[offsets[k] : offsets[k + 1]]
                edge = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid and len(spans.values):
                    begin, end = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(edge, np.minimum(begin, len(text)), 1)
                    np.add.at(edge, np.minimum(end, len(text)), -1)
                gone = np.cumsum(edge[:-1]) > 0
                if whole_characters and gone.any():
                    first = (text & 0xC0) != 0x80
                    gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs_removed.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
            added = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs_removed, pa.int64())]
            shown = [c for c in names if c != marked_by]
            yield pa.record_batch([*(piece.column(c) for c in shown), *added], names=[*shown, "kept", "n_bytes", "n_removed", "n_spans"])

    placed = runs.join(spans, ["value", "whole"]).select("doc_id", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    of_document = placed.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias(marked_by))
    marked = documents.join(of_document, "doc_id", "left")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*marked.columns[:-1]).schema.fields)
    return marked.mapInArrow(cut, f"{columns}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every document, as sizes and a hash of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
