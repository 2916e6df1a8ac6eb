"""Corpus operators against brute force, round trips and odd rows, on small made-up texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import components, embedding_neighbours, fingerprints, language, minhash, mixing, range_coder, repeats, sentencepiece_bpe, token_files, toxicity, url_reputation
from rollcall.llm.workspace import Workspace

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, and NULL, empty, blank and very long ones."""
    base, passage = words(1, 120), words(2, 60)
    near = base.split()
    near[60] = "changed"
    return [base, base, " ".join(near), passage + " " + words(3, 50), words(4, 50) + "\n" + passage, None, "", "  \n", "one", "One",
            "é" * 150, words(5, 20_000), "x" * 500, "a▁b \U00020000 <s>", None]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_near_duplicates(spark, documents):
    got = {row["doc_id"]: row for row in minhash.near_duplicates(documents).collect()}
    assert [got[i]["component_id"] for i in range(15)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 10, 11, 12, 13, 14]
    assert [got[i]["n_shingles"] for i in (0, 5, 6, 7, 8)] == [116, 0, 0, 0, 1]
    assert not got[2]["kept"] and got[5]["kept"]
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("short_list", [3, 100])
def test_near_duplicates_among_common_phrases(spark, monkeypatch, short_list):
    # Made-up texts of phrases that many of them share, some with a near copy or a chain of ever less similar ones.
    monkeypatch.setattr(minhash, "SHORT_LIST", short_list)
    draw = random.Random(12)
    phrases = [words(500 + k, 12) for k in range(60)]
    made = [draw.sample(phrases, 12) for _ in range(300)]
    for k in range(0, 120, 2):
        changed = list(made[k])
        changed[draw.randrange(12)] = draw.choice(phrases)
        made.append(changed)
        made.append([*changed[:-1], words(900 + k, 4)])
    texts = [" ".join(parts) for parts in made]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["component_id"] for row in minhash.near_duplicates(table).collect()}
    assert len(set(expected)) < len(sets) - 60
    assert [got[i] for i in range(len(sets))] == expected


@pytest.mark.parametrize("at_once", [4, 1 << 20])
def test_components_of_chains_and_dense_groups(spark, monkeypatch, at_once):
    # A chain of 200, a group in which each of 60 is tied to 15 others, and a pair given twice.
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    links = [(k + 1, k) for k in range(199)] + [(300 + k, 300 + (k + step) % 60) for k in range(60) for step in range(1, 16)] + [(400, 401), (401, 400), (5, 5)]
    random.Random(8).shuffle(links)
    workspace = Workspace(spark)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), workspace)
    expected = {k: 0 for k in range(200)} | {300 + k: 300 for k in range(60)} | {400: 400, 401: 400}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    # A task that holds all links settles them without joins, however many a group has.
    assert workspace.tables == 1 or at_once == 4


def test_one_row_of_a_repeated_document_passes_the_stages(spark):
    # Made-up documents: 1 is stored twice, 2 also without its text, and two rows have no id.
    rows = [(1, words(51, 80)), (1, words(51, 80)), (2, words(52, 80)), (2, None), (3, words(53, 80)), (None, words(54, 9)), (None, words(55, 9))]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], DOCUMENTS)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    got = sorted((row["doc_id"] or 0, row["text"]) for row in docs.collect())
    assert got == sorted((i or 0, text) for i, text in [*rows[1:3], *rows[4:]])


def test_repeats_against_all_windows(documents, texts):
    data = [(t or "").encode() for t in texts]
    places = {}
    for k, text in enumerate(data):
        for i in range(len(text) - 199):
            places.setdefault(text[i : i + 200], []).append((k, i))
    gone = [np.zeros(len(text), bool) for text in data]
    for found in places.values():
        for k, i in found if len(found) > 1 else []:
            gone[k][i : i + 200] = True
    got = {row["doc_id"]: row for row in repeats.remove_repeats(documents).collect()}
    for k, text in enumerate(data):
        assert bytes(got[k]["kept"]) == bytes(b for b, g in zip(text, gone[k], strict=True) if not g)
        assert (got[k]["n_bytes"], got[k]["n_removed"]) == (len(text), gone[k].sum())
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_pieces_equal_the_library(documents, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=sentencepiece_bpe.model_in())
    for row in sentencepiece_bpe.encode_and_decode(documents, sentencepiece_bpe.model_in()).collect():
        expected = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert row["token_ids"] == expected
        assert row["decoded"] == library.decode(expected)


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, path, str(tmp_path / "tokens"))
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        expected = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["ids"], row["start"], row["n_tokens"]) == (expected, start, len(expected))
        start += len(expected)


def test_a_segment_takes_documents_until_it_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 10)
    runs = [(pa.array([2 * k, 2 * k + 1]), np.full(4, k, np.int32), np.array([1, 3])) for k in range(5)]
    found = [(doc_ids.to_pylist(), ids.tolist(), lengths.tolist()) for doc_ids, ids, lengths in token_files.segments(runs)]
    assert found == [
        ([0, 1, 2, 3, 4, 5], [0] * 4 + [1] * 4 + [2] * 4, [1, 3] * 3),
        ([6, 7, 8, 9], [3] * 4 + [4] * 4, [1, 3] * 2),
    ]


def test_cuts_change_no_token():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = token_files.ByteTokenizer(file.read())
    # Short made-up texts that put marks, digits, white space and apostrophes side by side.
    parts = ["a", "B", "'s", "'", "''", "re", " ", "  ", "\n", "\n\n", "\r", "1", ".", "!?", "\u00e9", "\u00d7", "\u2026", "\u00a0", "\u3000", "\u4e2d", "\x00"]
    draw = random.Random(3)
    made = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)]
    ids, lengths = tokenizer.encode(pa.array(made))
    expected = [[*e.ids, 2] for e in tokenizer.tokenizer.encode_batch_fast(made, add_special_tokens=False)]
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_added_tokens_keep_their_own_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    made = ["a b", "x <|endoftext|> y", "", "<|endoftext|>", "it's  <|endoftext|><|endoftext|>\n1", "<|endoftext", "c"]
    ids, lengths = token_files.ByteTokenizer(definition).encode(pa.array(made))
    expected = [[*library.encode(text, add_special_tokens=False).ids, 2] for text in made]
    assert 50256 in expected[1]
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_a_damaged_block_is_noticed():
    ids = np.arange(5000, dtype=np.int32) % 700
    distinct, weights = range_coder.frequencies(ids)
    codes = range_coder.encode_blocks(ids, distinct, weights)
    assert (range_coder.decode_blocks(codes, distinct, weights)[:5000] == ids).all()
    row = {"part": 0, "segment": 0, "n_ids": 5000, "distinct": distinct, "weights": weights, "codes": codes, "checksums": [0] * len(codes)}
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(row)


def test_surprises_after_long_runs_survive_the_coder():
    # Made-up ids: runs that one prediction gets right, broken by ids that occur once among very many frequent ones.
    ids = np.zeros(20 * range_coder.BLOCK_IDS, np.int32)
    ids[np.random.default_rng(4).choice(len(ids), 60, replace=False)] = np.arange(1, 61)
    ids[range_coder.BLOCK_IDS - 1 :: range_coder.BLOCK_IDS] = np.arange(100, 120)
    distinct, weights = range_coder.frequencies(ids)
    codes = range_coder.encode_blocks(ids, distinct, weights)
    assert (range_coder.decode_blocks(codes, distinct, weights) == ids).all()
    assert sum(map(len, codes)) < 1000
    with pytest.raises(ValueError, match="distinct"):
        range_coder.frequencies(np.arange(range_coder.SCALE + 1))


def test_fingerprints(spark, documents):
    tree = fingerprints.fingerprint(F.col("text"))
    got = {row[0]: row[1] for row in documents.select("doc_id", tree).collect()}
    assert got[0] == got[1] != got[2] and got[5] == got[6] != got[7]
    a, b = (spark.createDataFrame([(t,)], "text string") for t in ("One.\nTwo.\nThree.\n", "One.\nOther.\nThree.\n"))
    pair = a.select("text", tree.alias("a")).join(b.select(tree.alias("b")))
    assert pair.select(fingerprints.edited_paragraphs(F.col("text"), F.col("a"), F.col("b"))).first()[0] == ["Two.\n"]
    assert 0.6 < pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] < 0.7


def test_unchanged_parts_of_long_sentences_keep_their_leaves(spark):
    # Made-up texts without line or sentence ends, one of them without blanks, one of astral characters, one of a single letter.
    draw = random.Random(8)
    firsts = [words(61, 20), words(62, 2000), "".join(draw.choices("0123456789abcdef", k=300)), "".join(map(chr, draw.choices(range(0x20000, 0x20100), k=200)))]
    rows = [(k, first + " " + words(70 + k, 300), first + " " + words(80 + k, 20)) for k, first in enumerate(firsts)] + [(4, "x" * 5000, "x" * 5000)]
    tree = [fingerprints.fingerprint(F.col(c)) for c in ("a", "b")]
    table = spark.createDataFrame(rows, "k int, a string, b string").select("*", tree[0].alias("tree_a"), tree[1].alias("tree_b"))
    for row in table.select("*", fingerprints.likeness(F.col("tree_a"), F.col("tree_b")).alias("alike"), fingerprints.paragraphs(F.col("a")).alias("parts")).collect():
        assert row["alike"] > 0
        assert "".join(row["parts"]) == row["a"]
        assert len(row["parts"]) < 4 if row["k"] == 4 else len(row["parts"]) > 10


def test_every_document_has_the_next_one(documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_RANGE", 4)
    got = {row["doc_id"]: row["next"]["own_id"] for row in fingerprints.with_next(documents, {"own_id": F.col("doc_id")}).collect()}
    assert got == {i: (i + 1) % 15 for i in range(15)}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    points = np.repeat(centres, 12, axis=0) + rng.normal(scale=0.18, size=(72, 16))
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    rows += [(72, rows[0][1], 0), (73, None, 0), (74, [0.0] * 16, 0), (75, [float("nan")] * 16, 0), (76, rows[0][1], None), (77, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {row["vec_id"]: row["n_links"] for row in embedding_neighbours.near_duplicate_vectors(table).collect()}
    units = points[[*range(72), 0]] / np.linalg.norm(points[[*range(72), 0]], axis=1)[:, None]
    label = np.array([*(np.arange(72) % 2), 0])
    alike = (units @ units.T >= 0.93) & (label[:, None] == label)
    assert [got[i] for i in range(78)] == [*(alike.sum(1) - 1), 0, 0, 0, 0, 0]


def test_pairs_among_vectors_that_are_all_alike(spark):
    # Made-up vectors with a mean cosine of 0.8, each with one partner at a cosine of about 0.94.
    rng = np.random.default_rng(6)
    centre = np.eye(64)[0] * 2
    single = centre + rng.normal(size=(10_000, 64)) / 8
    points = np.concatenate([single, single + rng.normal(size=single.shape) * 0.098])
    units = points / np.linalg.norm(points, axis=1)[:, None]
    expected = np.concatenate([(units[k : k + 1000] @ units.T >= 0.93).sum(axis=1) - 1 for k in range(0, len(units), 1000)])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(units)), "embedding": list(units), "label": np.zeros(len(units), np.int32)}))
    found = embedding_neighbours.near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0]
    assert expected.sum() > 5000
    assert found >= 0.99 * expected.sum()


def test_models_learn_and_handle_empty_texts(spark, documents):
    clean = [words(i, 30) for i in range(60)]
    rude = [f"{words(100 + i, 30)} zzinsult{'abc'[i % 3]} {words(i, 5)}" for i in range(60)]  # a made-up insult
    model = toxicity.train_subword_model(pa.array(clean + rude), np.repeat([0, 1], 60))
    scores = model.score(pa.array([words(900, 40), words(901, 40) + " zzinsultx", "", "..."]))
    assert scores[0] < 0.5 < scores[1] and scores[2] == scores[3] == 0
    known = spark.createDataFrame([(i, words(i, 30) if i % 2 else words(i, 30).upper().replace("A", "ß"), f"l{i % 2}", None, 0) for i in range(80)], DOCUMENTS)
    fitted = language.fit_languages(known)
    found = {row["doc_id"]: row for row in language.predict_languages(known.unionByName(documents), fitted).where("text is null or lang like 'l%'").collect()}
    assert {row["lang_pred"] for row in found.values() if row["text"] is None} <= {"und"}
    assert language.predict_languages(documents, language.fit_languages(documents.limit(0))).where("lang_pred != 'und'").count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, words(i, 10 + i % 50), "en" if i % 3 else None, f"s{i % 4}", 0) for i in range(400)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCUMENTS), 0.5).toPandas()
    share = (mixed.tokens * mixed.weight).groupby(mixed.source).sum()
    target = mixed.groupby("source").tokens.sum() ** mixing.TEMPER
    assert np.allclose(share / share.sum(), target / target.sum(), atol=1e-3)
    assert abs((mixed.tokens * mixed.probability).sum() / mixed.tokens.sum() - 0.5) < 1e-6
    assert mixing.mix_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/x?y", "https://a.example.com/en/", "ftp://b.net/es/1#t", "no url", None, "http://c.org", "http://bad.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 60 + [("c.org", 1)] * 60, "host string, usable int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.filter_urls(pages, url_reputation.host_reputation(outcomes)).collect()}
    assert got == {
        0: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("b.net", "/es/1", "net/es/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("c.org", "", None, "allow"), 6: ("bad.org", "/1", None, "block"),
    }
