"""Mixing a corpus to target weights.

Raking (iterative proportional fitting) finds a weight for every combination
of source, language and topic, so that the weighted tokens match all three
target distributions at once. Documents are then drawn with a probability in
proportion to their weight, calibrated so that the expected number of tokens
is the one asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
#: Raking ends once no value's share is off its target by more than this,
TOLERANCE = 1e-5
#: or once a round leaves more than this part of the gap, because the targets can't all be met.
STALLED = 0.98
#: Share of the corpus's tokens to draw.
TOKEN_SHARE = 0.5
#: A target share is the source's or language's token share to this power, so that small ones count for more.
TEMPER = 0.7


def occurrences(text: Column, mark: str) -> Column:
    """How often a character occurs in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def token_count(text: Column) -> Column:
    """Blanks and line ends in a text plus one: its words, near enough; 0 for NULL and empty texts."""
    return F.when(F.length(text) > 0, occurrences(text, " ") + occurrences(text, "\n") + 1).otherwise(0)


def layout_topic(text: Column, words: Column) -> Column:
    """A coarse topic by how a text is laid out: ``table``, ``note`` (under 100 words), ``article`` or ``book`` (from 2,000 words)."""
    cells = occurrences(text, "|")
    return F.when(cells * 5 > words, "table").when(words < 100, "note").when(words < 2000, "article").otherwise("book")


def measured(documents: DataFrame) -> DataFrame:
    """The documents with ``tokens``, and with ``topic`` by their layout where they have no such column."""
    counted = documents.withColumn("tokens", token_count(F.col("text")).cast("long"))
    return counted if "topic" in documents.columns else counted.withColumn("topic", layout_topic(F.col("text"), F.col("tokens")))


def tempered_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Target share of each value of a margin: its token share to the power ``TEMPER``, scaled to sum to 1."""
    sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(TEMPER)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(margin, (F.col("size") / total).alias("target"))


def margin_gaps(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``margin``, ``value``, ``target`` and ``reached`` share of every value of every margin."""
    total = cells.select(F.sum(F.col("tokens") * F.col("weight"))).scalar()
    found = []
    for margin, target in targets.items():
        now = cells.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now")).select(F.col(margin).alias("value"), "now")
        both = target.join(now, target[margin].eqNullSafe(now["value"]), "left")
        reached = F.coalesce(F.try_divide("now", total), F.lit(0.0))
        found.append(both.select(F.lit(margin).alias("margin"), target[margin].cast("string").alias("value"), "target", reached.alias("reached")))
    return reduce(DataFrame.unionByName, found)


def rake(cells: DataFrame, targets: dict[str, DataFrame], workspace: Workspace) -> DataFrame:
    """``cells`` with ``weight``, such that the shares of ``tokens * weight`` match the targets.

    ``cells`` has a column for each margin and ``tokens``; each target has its
    margin's column and ``target``. NULL is a value like any other. A value
    without a target, or with target 0, gets weight 0. Each round fits the
    margins in turn, until all are met or no more is gained; ``margin_gaps``
    tells which targets can't be met.
    """
    cells, gap = cells.withColumn("weight", F.lit(1.0)), float("inf")
    while True:
        for margin, target in targets.items():
            # One row for each value of the margin: what its weights must be multiplied by.
            now = cells.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            factor = now.join(target.withColumnRenamed(margin, "value"), F.col(margin).eqNullSafe(F.col("value"))).select(
                F.col(margin).alias("value"), F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0).alias("factor")
            )
            joined = cells.join(factor, F.col(margin).eqNullSafe(F.col("value")), "left")
            cells = joined.select(*targets, "tokens", (F.col("weight") * F.coalesce("factor", F.lit(0.0))).alias("weight"))
        cells = workspace.store(cells)
        before, gap = gap, margin_gaps(cells, targets).agg(F.max(F.abs(F.col("target") - F.col("reached")))).first()[0] or 0.0
        if gap <= TOLERANCE or gap > STALLED * before:
            return cells


def calibrate(cells: DataFrame, wanted: float) -> float:
    """The factor by which weights become probabilities that draw ``wanted`` tokens on average.

    Probabilities stop at 1. What that takes away is made up by the others, in
    steps of one sum over the cells each. More cells reach 1 with every step but
    the last, so there are few.
    """
    total = cells.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0] or 0.0
    scale = wanted / total if total else 0.0
    while True:
        sure = F.col("weight") * scale >= 1
        full, free = cells.agg(
            F.sum(F.when(sure, F.col("tokens")).otherwise(0)), F.sum(F.when(sure, 0.0).otherwise(F.col("tokens") * F.col("weight")))
        ).first()
        if not free or wanted <= full or abs((wanted - full) / free - scale) <= 1e-9 * scale:
            return scale
        scale = (wanted - full) / free


def mix_documents(documents: DataFrame, token_share: float = TOKEN_SHARE, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """``measured`` documents, mixed (see ``mix_measured``)."""
    return mix_measured(measured(documents), token_share, targets)


def mix_measured(documents: DataFrame, token_share: float = TOKEN_SHARE, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Documents that have all ``MARGINS`` and ``tokens``, with ``weight``, ``probability`` and ``drawn``; columns of those names are replaced.

    Whether a document is drawn depends on a hash of its ``doc_id`` only, so a
    rerun draws the same ones, and rows that repeat an id go together. Texts
    without words are never drawn. Without ``targets``, every margin aims at its
    tempered token shares.
    """
    workspace = Workspace(documents.sparkSession)
    documents = documents.drop("weight", "probability", "drawn")
    cells = workspace.store(documents.where("tokens > 0").groupBy(*MARGINS).agg(F.sum("tokens").cast("double").alias("tokens")))
    weights = rake(cells, targets or {m: workspace.store(tempered_targets(cells, m)) for m in MARGINS}, workspace)
    wanted = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    scale = calibrate(weights, wanted)

    same = reduce(lambda a, b: a & b, [documents[m].eqNullSafe(weights[m]) for m in MARGINS])
    weight = F.when(documents["tokens"] > 0, F.coalesce(weights["weight"], F.lit(0.0))).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    mixed = documents.join(weights, same, "left").select(*[documents[c] for c in documents.columns], weight.alias("weight"))
    return mixed.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale)).withColumn("drawn", draw < F.col("probability"))


def mixed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cell, weight and probability in the mix, and whether it is drawn."""
    documents = measured(read_table(spark, tables_dir, "documents"))
    # Counted once: the mix itself needs no text.
    counts = Workspace(spark).store(documents.select("doc_id", *MARGINS, "tokens"))
    return mix_measured(counts).select("doc_id", *MARGINS, "tokens", "weight", "probability", "drawn")
