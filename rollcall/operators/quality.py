"""Integrity checks of the normalised records: keys, references and column rules.

The checks return the violations as rows instead of rejecting a load, so a
loader can report them, quarantine the rows and still write the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import iso_date


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part: (keys..., n_rows).

    NULLs group together, as in a primary key check. The count is a partial
    aggregate, so a hot key is combined on the map side before the shuffle.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(any_null).alias("has_null"))
        .where((F.col("n_rows") > 1) | F.col("has_null"))
        .drop("has_null")
    )


def primary_key_violations(tables: Iterable[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Violations of several declared primary keys: (table_name, key_values, n_rows).

    ``key_values`` lists the key columns' values as text in declared order,
    NULL elements kept.
    """
    parts = [
        key_violations(df, keys).select(
            F.lit(name).alias("table_name"),
            F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"),
            "n_rows",
        )
        for name, df, keys in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value: (child_value, n_rows)."""
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("child_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("child_value"))
    return counts.join(parents, "child_value", "left_anti")


def foreign_key_violations(references: Iterable[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """References to missing parents: (reference, child_value, n_rows).

    Each item is (reference name, child, child column, parent, parent column).
    Comparison is exact and NULL child values are never violations.
    """
    parts = [
        orphan_references(child, ccol, parent, pcol).select(
            F.lit(name).alias("reference"), "child_value", "n_rows"
        )
        for name, child, ccol, parent, pcol in references
    ]
    return reduce(DataFrame.unionByName, parts)


def column_violations(
    table_name: str,
    raw: DataFrame,
    not_null: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    date_text: Sequence[str] = (),
) -> DataFrame:
    """Count raw values breaking NOT NULL, maximum length or ISO-date rules.

    One aggregate pass over the table computes every count, then the single
    result row is unpivoted: (table_name, column_name, rule, n_rows), with a
    row for every rule even when nothing breaks it.
    """
    checks: list[tuple[str, str, object]] = []
    for c in not_null:
        checks.append((c, "not_null", F.col(c).isNull()))
    for c, n in (max_lengths or {}).items():
        checks.append((c, "max_length", F.length(c) > n))
    for c in date_text:
        checks.append((c, "date", F.col(c).isNotNull() & iso_date(c).isNull()))
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', '{rule}', v{i}" for i, (c, rule, _) in enumerate(checks))
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(checks)}, {stack}) AS (column_name, rule, n_rows)",
    )


def column_rule_violations(specs: Iterable[tuple[str, DataFrame, dict]]) -> DataFrame:
    """Union of ``column_violations`` over several raw tables."""
    return reduce(DataFrame.unionByName, [column_violations(name, df, **rules) for name, df, rules in specs])
