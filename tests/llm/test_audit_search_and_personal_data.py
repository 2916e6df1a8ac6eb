"""The filter audit, the lexical search and the search for personal data, on small made-up texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rollcall.llm import filter_audit, lexical_search, personal_data

# ``part``, ``score`` and ``spans`` clash with names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, source string, part string, score string, spans string, print string"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(["sun", "moon", "star", "Ä1", "sky", "cloud", "rain", "wind"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, NULL, empty and very long ones, and marks that the filters look for."""
    plain = " ".join(f"word{k}" for k in range(80))
    return [plain, plain, plain.upper(), words(1, 60), plain + " #", None, "", "sun", "Sun\x85sun moon", words(2, 40_000), plain, "one|two", "\t \n"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    sources = ["a", "b", None, ""]
    rows = [(i, t, sources[i % 4], "x", "x", "x", "x") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "a", *"xxxx"), (None, "sun", "b", *"xxxx"), (None, texts[0], None, *"xxxx")]
    return spark.createDataFrame(rows, DOCUMENTS)


def failed_filters(row, rows):
    text = row["text"] or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = row["doc_id"] is not None and any(
        other["doc_id"] is not None and other["doc_id"] < row["doc_id"] and (other["text"] or "") == text for other in rows
    )
    checks = [
        len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)), copy,
    ]
    return {name for name, failed in zip("ABCDE", checks, strict=True) if failed}


def test_filter_audit_counts_every_order(spark, documents):
    rows = documents.collect()
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 7: (1, None), 99: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    facts = [(r["source"] or "", failed_filters(r, rows), *labels.get(r["doc_id"], (None, None))) for r in rows]
    want = {}
    for part in {fact[0] for fact in facts}:
        removed_in_all = Counter()
        for order in itertools.permutations("ABCDE"):
            left = [fact for fact in facts if fact[0] == part]
            for step, name in enumerate(order, 1):
                gone = [fact for fact in left if name in fact[1]]
                failing = [fact for fact in facts if fact[0] == part and name in fact[1]]
                left = [fact for fact in left if name not in fact[1]]
                removed_in_all[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(len(fact[1]) == 1 for fact in failing),
                    sum(fact[2] == 1 for fact in gone), sum(fact[3] == 1 for fact in gone), name,
                ]
        for key, counts in want.items():
            if key[0] == part:
                counts[-1] = removed_in_all[counts[-1]]
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(documents, table).collect()}
    assert got == want and len(got) == 3 * 600
    assert filter_audit.audit_filters(documents.limit(0), table).count() == 0


def test_lists_without_others():
    draw = random.Random(3)
    for _ in range(300):
        lists = [sorted(draw.sample(range(60), draw.randint(0, 50))) for _ in range(4)]
        assert filter_audit.without(lists[0], lists[1:]) == sorted(set(lists[0]) - set().union(*lists[1:]))
    assert filter_audit.gallop([1, 3, 5, 7, 9], 6, 1) == 3 and filter_audit.gallop([1, 3], 9, 0) == 2


def ranked_by_hand(rows, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(term.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))

    docs = [(r["doc_id"], terms(r["text"])) for r in rows]
    n, size = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holding, found = Counter(t for _, c in docs for t in c), []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc_id, counts in docs:
            m = 25 + 75 * sum(counts.values()) * n // size
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t, times in terms(text).items() if t in counts
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("limit, top", [(1, 3), (1 << 20, 10)])
def test_search_ranks_as_by_hand(spark, documents, limit, top):
    items = [(1, "Sun moon SUN"), (2, "word1 word2 word3"), (2, "word1 word2 word3"), (3, None), (4, "ä1 Ä1"), (5, "absent"), (6, words(2, 300))]
    got = lexical_search.best_matches(documents, spark.createDataFrame(items, "item_id long, text string"), top, limit)
    assert sorted(map(tuple, got.collect()), key=str) == ranked_by_hand(documents.collect(), items, top)
    assert lexical_search.best_matches(documents.limit(0), spark.createDataFrame(items[:1], "item_id long, text string")).count() == 0


def test_products_are_exact_beyond_single_doubles():
    draw = np.random.default_rng(1)
    impacts, weights = draw.integers(0, 10**6, (3, 9000)), draw.integers(0, 10**8, (9000, 2))
    weights[5, 1] = 10**12
    assert (lexical_search.exact_product(impacts, weights) == impacts.astype(object) @ weights.astype(object)).all()


def spans_by_plain_patterns(text):
    found = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match.group() if c in "0123456789"]
            doubled = sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1]))
            if {
                "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match.group().split(".")),
                "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15,
            }[kind]:
                found.append((kind, *match.span()))
    return found


def test_fixed_patterns_equal_plain_expressions():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice("01290..@@a_+- ()%é\n") for _ in range(draw.randint(0, 40)))
        assert personal_data.pattern_spans(text) == spans_by_plain_patterns(text)


@pytest.fixture(scope="module")
def field():
    return personal_data.train_span_field(personal_data.made_passages())


def test_field_finds_disguised_data_and_leaves_everyday_numbers(field):
    # Made-up passages from another seed than the ones that the field learned from.
    held_out = personal_data.made_passages(600, seed=99)
    right = sum(field.spans(text, [m.span() for m in re.finditer(r"\S+", text)]) == spans for text, spans in held_out)
    assert right >= 0.97 * len(held_out)
    # Made-up contact details.
    text = "Write to jane.doe [at] example [dot] org or call (017) 555-7713, since 2024-01-08."
    assert [(kind, text[a:b]) for kind, a, b, _ in personal_data.all_spans(text, field)] == [
        ("email", "jane.doe [at] example [dot] org"), ("phone", "(017) 555-7713")
    ]


def test_personal_data_keeps_pattern_spans_and_odd_rows(spark, field):
    # Made-up contact details in rows that are repeated, NULL, empty and very long.
    long = "so " * 200_000 + "+1 (017) 555-7713"
    texts = ["a.b@mail.example.com", "a.b@mail.example.com", None, "", long, "é 10.0.0.1 4111 1111 1111 1111"]
    rows = spark.createDataFrame([(min(k, 4), t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = personal_data.find_personal_data(rows, field).collect()
    for row, text in zip(got, texts, strict=True):
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["by_pattern"]] == spans_by_plain_patterns(text or "")
    assert personal_data.find_personal_data(rows.limit(0), field).count() == 0
