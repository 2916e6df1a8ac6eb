"""Mixing to targets that are hard to meet, on made-up documents whose columns clash with the operator's own names."""

import numpy as np

from rollcall.llm import mixing, repeats
from rollcall.llm.workspace import Workspace


def cell_table(spark, rows):
    return spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")


def target(spark, margin, shares):
    return spark.createDataFrame(list(shares.items()), f"{margin} string, target double")


def test_linked_sources_and_languages_meet_all_margins(spark):
    # 20 made-up sources that are each 90 to 99 percent one language.
    rows = []
    for k in range(20):
        strong = 900.0 + 5 * k
        for lang, tokens in (("en" if k % 2 else "de", strong), ("de" if k % 2 else "en", 1000 - strong)):
            rows += [(f"s{k}", lang, "note", tokens * 0.7), (f"s{k}", lang, "book", tokens * 0.3)]
    targets = {
        "source": target(spark, "source", {f"s{k}": (k + 1) / 210 for k in range(20)}),
        "lang": target(spark, "lang", {"en": 0.35, "de": 0.65}),
        "topic": target(spark, "topic", {"note": 0.5, "book": 0.5}),
    }
    cells = mixing.rake(cell_table(spark, rows), targets, Workspace(spark))
    gaps = mixing.margin_gaps(cells, targets).collect()
    assert len(gaps) == 24 and max(abs(g.target - g.reached) for g in gaps) <= mixing.TOLERANCE


def test_targets_that_exclude_each_other_end_and_are_reported(spark):
    cells = cell_table(spark, [("a", "en", "note", 10.0), ("b", "de", "note", 10.0)])
    targets = {"source": target(spark, "source", {"a": 0.9, "b": 0.1}), "lang": target(spark, "lang", {"en": 0.5, "de": 0.5})}
    gaps = mixing.margin_gaps(mixing.rake(cells, targets, Workspace(spark)), targets).collect()
    assert {g.value for g in gaps if abs(g.target - g.reached) > 0.1} == {"a", "b"}


def test_own_topics_and_clashing_columns_change_nothing(spark):
    rows = [(k, "word " * (5 + k % 9), "en" if k % 3 else None, f"s{k % 2}", f"t{k % 4}", "x", "x", "x") for k in range(200)]
    names = ["doc_id long", "text string", "lang string", "source string", "topic string", "_source string", "weight string", "_spans string"]
    docs = spark.createDataFrame(rows + rows[:3], ", ".join(names))
    mixed = mixing.mix_documents(docs).toPandas()
    plain = mixing.mix_documents(docs.drop("_source", "weight", "_spans")).toPandas()
    assert len(mixed) == 203 and set(mixed.topic) == {"t0", "t1", "t2", "t3"} and set(mixed._source) == {"x"}
    share = (mixed.tokens * mixed.weight).groupby(mixed.topic).sum()
    wanted = mixed.groupby("topic").tokens.sum() ** mixing.TEMPER
    assert np.allclose(share / share.sum(), wanted / wanted.sum(), atol=1e-4)
    assert sorted(mixed[mixed.drawn].doc_id) == sorted(plain[plain.drawn].doc_id)
    assert repeats.remove_repeats(docs).where("_spans = 'x'").count() == 203
