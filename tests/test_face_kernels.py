"""Face matching inside a task: exact decisions, memory and links. All faces are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.operators import facematch


def embeddings(faces):
    return pa.ListArray.from_arrays(pa.array(np.arange(0, faces.size + 1, faces.shape[1]), pa.int32()), pa.array(faces.astype(np.float32).ravel()))


def stored(folder, faces, **options):
    names = pa.array([f"S{k}" for k in range(len(faces))])
    order = pa.array(np.arange(len(faces)))
    pq.write_table(pa.table({"student_id": names, "enrol_order": order, "sighting_id": order, "embedding": embeddings(faces)}), folder / "part.parquet")
    return facematch.StoredGallery(str(folder), **options)


def sightings(faces):
    return pa.record_batch([pa.array(np.arange(len(faces))), embeddings(faces)], names=["sighting_id", "embedding"])


def peak_of_labelling(gallery, seen):
    label = facematch.match_batches(gallery, 0.6, "first", "Unknown", ["sighting_id"])
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in label(iter([seen]))) == seen.num_rows
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_labelling_needs_little_memory(tmp_path):
    faces = np.random.default_rng(2).normal(0, 0.06, (6000, 128))
    assert peak_of_labelling(stored(tmp_path, faces), sightings(faces)) < 80


@pytest.mark.parametrize("offset", [0, 1, 300, 1e25])
@pytest.mark.parametrize("rule", ["first", "nearest"])
def test_decisions_equal_the_plain_distance(tmp_path, offset, rule):
    rng = np.random.default_rng(3)
    gallery = np.float32(rng.normal(0, 0.05, (40, 128)) + offset)
    seen = np.concatenate([np.float32(gallery[rng.integers(0, 40, 300)] + rng.normal(0, 0.053, (300, 128))), gallery[:5]])
    d = np.sqrt(((seen[:, None].astype(float) - gallery.astype(float)) ** 2).sum(2))
    near = d <= 0.6
    chosen = near.argmax(1) if rule == "first" else np.where(near, d, np.inf).argmin(1)
    label = facematch.match_batches(stored(tmp_path, gallery), 0.6, rule, "Unknown", ["sighting_id"])
    got = next(label(iter([sightings(seen)]))).column("student_id").to_pylist()
    assert got == [f"S{c}" if n.any() else "Unknown" for c, n in zip(chosen, near)]


def test_memory_does_not_grow_with_the_gallery(tmp_path):
    faces = np.random.default_rng(2).normal(0, 0.06, (30_000, 128))
    assert peak_of_labelling(stored(tmp_path, faces), sightings(faces[:2000])) < 40


def test_somebody_seen_often_gives_few_links(tmp_path):
    faces = np.random.default_rng(4).normal(0, 0.01, (1000, 128))
    table = stored(tmp_path, faces, block_rows=100, id_column="sighting_id", order_column="sighting_id")
    links = [pair for batch in facematch.joining_batches(table, 0.6)(iter([sightings(faces)])) for pair in zip(*(c.to_pylist() for c in batch.columns))]
    assert len(links) < 2 * len(faces)
    smallest = np.arange(len(faces))
    for _ in range(5):
        for src, dst in links:
            smallest[src] = smallest[dst] = min(smallest[src], smallest[dst])
    assert not smallest.any()
