"""Column helpers: rounding with a factor, key cuts, carriage returns, slot starts, embedding checks."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions import cut_width, ratio_half_up, slot_start, strip_cr, valid_embedding


def test_percentage_rounding_uses_the_factor(spark):
    df = spark.createDataFrame([(68, 91), (3, 4), (1, 3)], "a int, b int")
    assert [r[0] for r in df.select(ratio_half_up("a", "b", 2, factor=100)).collect()] == [74.73, 75.0, 33.33]


def test_text_helpers(spark):
    df = spark.createDataFrame([("IDEPT1234\r",), ("a\rb\r",), (None,)], "x string")
    got = df.select(cut_width("x", 9), strip_cr("x")).collect()
    assert [tuple(r) for r in got] == [("IDEPT1234", "IDEPT1234"), ("a\rb\r", "ab"), (None, None)]


def test_slot_starts_increase_with_date_and_slot(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 8), 1), (dt.date(2024, 1, 8), 3), (dt.date(2024, 1, 9), 1)],
                               "d date, s int")
    starts = [r[0] for r in df.select(slot_start("d", "s")).collect()]
    assert starts == sorted(starts) and (starts[1] - starts[0]).total_seconds() == 6 * 3600


def test_valid_embedding_rules(spark):
    df = spark.createDataFrame([([1.0] * 128,), ([1.0] * 64,), (None,), ([1.0] * 127 + [None],)], "e array<float>")
    assert [r[0] for r in df.select(F.coalesce(valid_embedding("e"), F.lit(False))).collect()] == [True, False, False, False]
