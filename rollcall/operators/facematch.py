"""Vectorised face-distance kernels, run per Arrow batch inside Spark tasks.

Matching compares every sighting with every gallery entry: sightings x
gallery x 128 multiply-adds. Spark's higher-order array functions evaluate
that one element at a time; here each task takes an Arrow batch of rows,
stacks the embeddings into a matrix and computes all squared distances to a
block of the gallery with one matrix product. That product is in single precision,
which is fast and needs little memory; pairs that its rounding leaves open
are recomputed from the differences. So every accept/reject decision equals the
plain definition ``sqrt(sum((x - g)^2)) <= tolerance`` in double precision.

The gallery is a stored table. Tasks read it block by block from shared storage
and keep each sighting's best match so far, so its size bounds neither the
driver's memory nor a task's. Sightings are never shuffled by these kernels.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gallery entries that a task holds at once: 4 MB of 128 doubles each.
GALLERY_BLOCK = 4096
# Work per matrix block, in gallery cells, bounding task memory and fitting the processor's cache.
_BLOCK_CELLS = 1 << 20
# Pairs whose differences are held at once.
_EXACT_PAIRS = 1 << 13
# Bounds the rounding of a squared distance in single precision, as a share of both faces' squared lengths.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class StoredGallery:
    """Faces written in order, as a rule of enrolment: where they lie, their length, and the entries to hold at once."""

    path: str
    dim: int = 128
    block_rows: int = GALLERY_BLOCK
    id_column: str = "student_id"
    order_column: str = "enrol_order"

    def blocks(self) -> Iterator[dict]:
        """The entries in enrolment order, at most ``block_rows`` at a time, ready to be compared with."""
        files, folder = fs.FileSystem.from_uri(self.path.replace("s3a://", "s3://"))
        found = files.get_file_info(fs.FileSelector(folder))
        columns = [*{self.id_column, self.order_column}, "embedding"]
        for name in sorted(f.path for f in found if f.path.endswith(".parquet")):
            with files.open_input_file(name) as source:
                for batch in pq.ParquetFile(source).iter_batches(self.block_rows, columns=columns):
                    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                    mat = values.astype(np.float64).reshape(batch.num_rows, self.dim)
                    ids = np.array(batch.column(self.id_column).to_pylist(), dtype=object)
                    orders = batch.column(self.order_column).to_numpy(zero_copy_only=False)
                    yield with_entries({"ids": ids, "orders": orders, "mat": mat})

    def reader(self) -> Callable[[], Iterator[dict]]:
        """Gives the blocks as often as asked; a gallery of one block is read once and kept."""
        held: list[dict] = []

        def read() -> Iterator[dict]:
            if held:
                yield from held
                return
            count = 0
            for block in self.blocks():
                count += 1
                held[:] = [block] if count == 1 else []
                yield block

        return read


def embedding_matrix(values: pa.ListArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack embeddings into (n, dim) doubles; ``valid`` marks complete ones (right length, no NULL or NaN)."""
    if isinstance(values, pd.Series):
        values = pa.array(values, pa.list_(pa.float32()))
    right = (values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == dim)
    flat = values.filter(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    complete = ~np.isnan(flat).any(1)
    valid = right.copy()
    valid[right] = complete
    mat = np.zeros((len(values), dim))
    mat[valid] = flat[complete]
    return mat, valid


def _sq_distances(x: np.ndarray, g: dict) -> np.ndarray:
    xsq = (x * x).sum(1)
    d2 = xsq[:, None] + g["sq"][None, :] - 2.0 * (x @ g["mat"].T)
    return np.maximum(d2, 0.0), xsq


def _exact(x: np.ndarray, g: dict, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    d = np.empty(len(i))
    for a in range(0, len(i), _EXACT_PAIRS):
        diff = x[i[a : a + _EXACT_PAIRS]] - g["mat"][j[a : a + _EXACT_PAIRS]]
        d[a : a + _EXACT_PAIRS] = np.sqrt((diff * diff).sum(1))
    return d


def comparable(x: np.ndarray, centre: np.ndarray, entries: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows in single precision whose product with rows of the other side is their squared distance, less its rounding.

    Also gives their squared lengths, measured like the rows from ``centre``: the
    nearer the rows lie to it, the smaller the rounding. One side are
    gallery ``entries``, the other is compared with them.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        moved = x - centre
        sq = (moved * moved).sum(1)
        one, least = np.ones(len(x)), sq * (1 - _ROUNDING)
        return np.column_stack([-2 * moved, one, least] if entries else [moved, least, one]).astype(np.float32), sq


def cells_within(rows: np.ndarray, entries: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (i, j), in order, of ``comparable`` rows and entries that may be that close, and their products.

    Values too large for single precision give no number; such places are kept.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        products = (rows @ entries.T).ravel()
    at = np.flatnonzero(~(products > limit))
    return at // max(1, len(entries)), at % max(1, len(entries)), products[at]


def with_entries(g: dict) -> dict:
    """The block ``g`` with its entries made ``comparable``."""
    centre = g["mat"].mean(0) if len(g["mat"]) else 0.0
    centre = centre if np.isfinite(centre).all() else np.zeros(g["mat"].shape[1])
    entries, moved_sq = comparable(g["mat"], centre, True)
    return {**g, "centre": centre, "entries": entries, "moved_sq": moved_sq}


def pairs_within(x: np.ndarray, g: dict, tolerance: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each span (a, b) of rows, the pairs (i, j) with distance <= tolerance, in order; i counts from a."""
    rows, sq = comparable(x, g["centre"], False)
    t2 = tolerance * tolerance
    for a, b in _blocks(len(x), g):
        i, j, least = cells_within(rows[a:b], g["entries"], t2 * (1 + 1e-6))
        most = least + 2 * _ROUNDING * (sq[a:b][i] + g["moved_sq"][j])
        within = np.isfinite(least) & (most <= t2 * (1 - 1e-6))
        unsure = np.flatnonzero(~within)
        within[unsure] = _exact(x[a:b], g, i[unsure], j[unsure]) <= tolerance
        yield a, b, i[within], j[within]


def nearest_pairs(x: np.ndarray, g: dict, exclude: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Like ``pairs_within``, the pairs of each row with the entries that may be its nearest, ``exclude`` left out."""
    rows, sq = comparable(x, g["centre"], False)
    for a, b in _blocks(len(x), g):
        with np.errstate(over="ignore", invalid="ignore"):
            least = rows[a:b] @ g["entries"].T
        most = np.where(np.isfinite(least), least + 2 * _ROUNDING * (sq[a:b, None] + g["moved_sq"]), np.inf)
        own = np.flatnonzero(exclude[a:b] >= 0)
        most[own, exclude[a:b][own]] = np.inf
        yield a, b, *np.nonzero(~(least > most.min(1)[:, None] * (1 + 1e-6)))


def likely_pairs(directions: np.ndarray, share: float):
    """A quicker ``pairs_within`` that may miss pairs: it compares sketches, the faces' coordinates along ``directions``.

    Only pairs whose sketches are close, with at most ``share`` of the squared
    tolerance between them, have their distance computed.
    """

    def find(x: np.ndarray, g: dict, tolerance: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        entries, rows = ((side - g["centre"]).astype(np.float32) @ directions for side in (g["mat"], x))
        entries, rows = comparable(entries, 0, True)[0], comparable(rows, 0, False)[0]
        for a, b in _blocks(len(x), g):
            i, j, _ = cells_within(rows[a:b], entries, share * tolerance * tolerance)
            within = _exact(x[a:b], g, i, j) <= tolerance
            yield a, b, i[within], j[within]

    return find


def _blocks(n: int, g: dict):
    step = max(1, _BLOCK_CELLS // max(1, len(g["ids"])))
    for a in range(0, n, step):
        yield a, min(n, a + step)


def label(
    x: np.ndarray, valid: np.ndarray, g: dict, tolerance: float | None, rule: str, exclude: np.ndarray | None = None,
    tie_order: np.ndarray | None = None, find: Callable = pairs_within,
) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the index of the chosen gallery entry (-1 for none) and its exact distance.

    ``rule="first"``: the first entry (enrolment order) within tolerance.
    ``rule="nearest"``: the closest within tolerance (``tolerance=None``:
    the closest at any distance); equal distances go to the entry with the
    smallest ``tie_order`` (by default the earlier entry in enrolment order).
    ``exclude`` gives, per row, a gallery index the row may not match (itself).
    ``find`` gives the pairs within tolerance.
    """
    pick = np.full(len(x), -1, dtype=np.int64)
    dist = np.full(len(x), np.nan)
    if len(g["ids"]) == 0:
        return pick, dist
    exclude = np.full(len(x), -1) if exclude is None else exclude
    for a, b, i, j in nearest_pairs(x, g, exclude) if tolerance is None else find(x, g, tolerance):
        allowed = valid[a:b][i] & (exclude[a:b][i] != j)
        i, j = i[allowed], j[allowed]
        if rule == "nearest":
            order = np.lexsort((j if tie_order is None else tie_order[j], _exact(x[a:b], g, i, j), i))
            i, j = i[order], j[order]
        i, chosen = np.unique(i, return_index=True)
        pick[a + i], dist[a + i] = j[chosen], _exact(x[a:b], g, i, j[chosen])
    return pick, dist


def match_batches(gallery: StoredGallery, tolerance: float, rule: str, unknown: str, keep: list[str], find: Callable = pairs_within):
    """``mapInArrow`` function: label each row; keeps the ``keep`` columns and adds
    student_id, distance and the chosen entry's enrol_order (NULL when unknown).

    The blocks come in enrolment order. With ``rule="first"`` a row is therefore
    settled by the first block that holds a match, and later blocks skip it.
    """
    read = gallery.reader()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = embedding_matrix(batch.column("embedding"), gallery.dim)
            ids = np.full(len(x), unknown, dtype=object)
            best, orders = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
            open_rows = np.flatnonzero(valid)
            for block in read():
                if not len(open_rows):
                    break
                idx, dist = label(x[open_rows], np.ones(len(open_rows), dtype=bool), block, tolerance, rule, find=find)
                # Equal distances stay with the earlier block, the earlier enrolled student.
                better = (idx >= 0) & (dist < best[open_rows])
                rows, idx = open_rows[better], idx[better]
                ids[rows], orders[rows], best[rows] = block["ids"][idx], block["orders"][idx], dist[better]
                if rule == "first":
                    open_rows = open_rows[~better]
            none = np.isinf(best)
            found = [pa.array(ids, pa.string()), pa.array(best, mask=none), pa.array(orders, mask=none)]
            yield pa.record_batch([*(batch.column(c) for c in keep), *found], names=[*keep, "student_id", "distance", "enrol_order"])

    return run


def pair_batches(gallery: StoredGallery, within: float | None, key: str, exclude_same: bool, nearest_only: bool):
    """``mapInArrow`` function over rows with ``key`` and ``embedding``.

    Emits (key, other, d): every gallery entry within ``within`` (excluding
    the row's own key when ``exclude_same``), or with ``nearest_only`` the
    single nearest such entry, equal distances going to the smaller id.
    """
    if within is None and not nearest_only:
        raise ValueError("all pairs at any distance would be the full product; give a bound or ask for the nearest")
    read = gallery.reader()

    def pairs(keys: np.ndarray, others: np.ndarray, d: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys, pa.string()), pa.array(others, pa.string()), pa.array(d, pa.float64())], names=[key, "other", "d"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = embedding_matrix(batch.column("embedding"), gallery.dim)
            keys = np.array(batch.column(key).to_pylist(), dtype=object)
            nearest, best = np.full(len(x), "", dtype=object), np.full(len(x), np.inf)
            for block in read():
                pos = {k: i for i, k in enumerate(block["ids"])} if exclude_same else {}
                own = np.array([pos.get(k, -1) for k in keys], dtype=np.int64)
                if nearest_only:
                    by_id = np.argsort(np.argsort(block["ids"].astype(str), kind="stable"), kind="stable")
                    idx, dist = label(x, valid, block, within, "nearest", own, by_id)
                    found = np.where(idx >= 0, block["ids"][idx], "")
                    better = (idx >= 0) & ((dist < best) | (dist == best) & (found < nearest))
                    nearest[better], best[better] = found[better], dist[better]
                    continue
                for a, b, i, j in pairs_within(x, block, within):
                    other = valid[a:b][i] & (own[a:b][i] != j)
                    i, j = i[other], j[other]
                    if len(i):
                        yield pairs(keys[a + i], block["ids"][j], _exact(x[a:b], block, i, j))
            if nearest_only:
                ok = np.isfinite(best)
                yield pairs(keys[ok], nearest[ok], best[ok])

    return run


def smallest_joined(own: np.ndarray, other: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each of ``own`` and ``other`` hangs together with through the pairs (own[i], other[j])."""
    own, other = own.copy(), other.copy()
    while True:
        least = np.minimum(own[i], other[j])
        if np.array_equal(least, own[i]) and np.array_equal(least, other[j]):
            return own, other
        np.minimum.at(own, i, least)
        np.minimum.at(other, j, least)


def joining_batches(faces: StoredGallery, within: float):
    """``mapInArrow`` function over rows (sighting_id, embedding) of the stored ``faces``.

    Emits links (src, dst) that join all rows within the distance, directly or
    through others. Rows and entries carry the smallest id that they are known to
    hang together with, and a link tells that such an id gave way to a smaller one.
    So there are no more links than rows compared, however often somebody was seen.
    A pair is left to the task that holds its smaller id where the
    block has only smaller ones.
    """
    read = faces.reader()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = embedding_matrix(batch.column("embedding"), faces.dim)
            x, ids = x[valid], batch.column("sighting_id").to_numpy()[valid]
            own = ids.copy()
            for block in read():
                if not len(ids) or block["orders"][-1] < ids.min():
                    continue
                other = block["orders"].copy()
                for a, b, i, j in pairs_within(x, block, within):
                    before = np.concatenate([own[a:b], other])
                    own[a:b], other = smallest_joined(own[a:b], other, i, j)
                    after = np.concatenate([own[a:b], other])
                    moved = before != after
                    if moved.any():
                        src, dst = np.unique([before[moved], after[moved]], axis=1)
                        yield pa.record_batch([src, dst], names=["src", "dst"])

    return run


def close_pairs(
    rows: DataFrame, key: str, gallery: StoredGallery, within: float | None, exclude_same: bool = True, nearest_only: bool = False
) -> DataFrame:
    """(key, other, d) pairs of ``rows`` against the stored gallery (see ``pair_batches``)."""
    schema = f"{key} string, other string, d double"
    return rows.select(F.col(key).cast("string"), "embedding").mapInArrow(
        pair_batches(gallery, within, key, exclude_same, nearest_only), schema
    )


def sketch_directions(dim: int, size: int, seed: int) -> np.ndarray:
    """``size`` perpendicular directions (dim x size) drawn at random, fixed by ``seed``."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, size)))[0].astype(np.float32)


# Tasks receive these kernels by value, so executors need only NumPy and
# pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
