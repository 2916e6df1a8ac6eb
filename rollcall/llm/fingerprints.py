"""Document fingerprints: a hash tree over sections and paragraphs.

Paragraphs are lines; a long line is cut after each sentence, and a long
sentence after words that their hashes choose. A section ends after a paragraph
whose own hash says so. Nothing is cut after a fixed number, so an insertion
changes what is around it and leaves the rest alone. The root is the hash of
the sections' hashes: equal roots mean equal texts, and where two trees
differ, the differing branches lead to the edited paragraphs. Everything is
made of built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import read_table

#: Hexadecimal digits that end a section when a paragraph's hash ends with one of them: one paragraph in eight.
SECTION_ENDS = "[01]"
#: Of so many words in a row, at least one ends a paragraph, but sentences with fewer characters than ``SHORT`` stay whole.
WORDS = 12
SHORT = 60
#: Sentences end at a line end or after a mark and a blank.
SENTENCES = r"(?<=\n|[.!?|] )(?=[\s\S])"
#: Words end before the next one; beyond 40 characters without a blank, each character counts as a word.
#: Java's lookbehind counts characters beyond U+FFFF as one only if the pattern holds such a character.
WORD_ENDS = r"(?<=\s)(?=\S)|(?<=[\S%s]{40})(?=\S)(?![\uDC00-\uDFFF])" % "\U00020000"
#: Documents that one task orders to find each document's successor, near enough.
DOCUMENTS_PER_RANGE = 2000
MOST_RANGES = 10_000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the value, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def cut_sentence(sentence: Column) -> Column:
    """The sentence cut after the word with the smallest hash of every ``WORDS`` words in a row.

    Such a word depends on its neighbours only, so equal runs of words are cut
    alike wherever they stand. Of equal words in a row only the first can end a
    piece. Shorter sentences stay whole.
    """

    def smallest(hashes: Column) -> Column:
        def place(start: Column) -> Column:
            return bound(F.slice(hashes, start, WORDS), lambda near: start - 1 + F.array_position(near, F.array_min(near)).cast("int"))

        found = F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(hashes) - (WORDS - 1)), place))
        inner = F.filter(found, lambda k: (k < F.size(hashes)) & ((k == 1) | (F.get(hashes, k - 1) != F.get(hashes, k - 2))))
        return F.concat(F.array(F.lit(0)), inner, F.array(F.size(hashes)))

    def pieces(words: Column) -> Column:
        ends = bound(F.transform(words, lambda word: F.crc32(word)), smallest)
        return bound(ends, lambda at: F.transform(
            F.slice(at, F.lit(2), F.size(at) - 1), lambda end, k: F.array_join(F.slice(words, F.get(at, k) + 1, end - F.get(at, k)), "")
        ))

    cut = bound(F.split(sentence, WORD_ENDS), lambda words: F.when(F.size(words) < WORDS, F.array(sentence)).otherwise(pieces(words)))
    return F.when(F.length(sentence) < SHORT, F.array(sentence)).otherwise(cut)


def paragraphs(text: Column) -> Column:
    """A text's paragraphs, white space included, so that joined they give the text; NULL counts as empty."""
    return F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCES), cut_sentence))


def fingerprint(text: Column) -> Column:
    """The tree as text: the root, a colon, and the paragraphs' hashes, with ``/`` between sections and ``-`` within."""
    leaves = F.array_join(F.transform(paragraphs(text), lambda p: F.substring(F.md5(p), 1, 16)), "-")
    tree = F.regexp_replace(leaves, f"({SECTION_ENDS})-", "$1/")
    root = F.sha2(F.array_join(F.transform(F.split(tree, "/"), lambda section: F.sha2(section, 256)), "/"), 256)
    return F.concat(root, F.lit(":"), tree)


def leaves(tree: Column) -> Column:
    """The distinct paragraph hashes of a fingerprint."""
    return F.array_distinct(F.split(F.substring_index(tree, ":", -1), "[-/]"))


def likeness(tree: Column, other: Column) -> Column:
    """Twice the common paragraphs over all paragraphs of both trees: 1 for equal texts, 0 without a common paragraph."""
    a, b = leaves(tree), leaves(other)
    alike = 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    return F.when(F.substring_index(tree, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(F.least(alike, F.lit(1 - 1e-9)))


def edited_paragraphs(text: Column, tree: Column, other: Column) -> Column:
    """The paragraphs of ``text`` that the other tree lacks, looked for only in sections that the other tree lacks."""
    sections = F.array_except(F.split(F.substring_index(tree, ":", -1), "/"), F.split(F.substring_index(other, ":", -1), "/"))
    changed = F.array_except(F.flatten(F.transform(sections, lambda s: F.split(s, "-"))), leaves(other))
    return F.filter(paragraphs(text), lambda p: F.array_contains(changed, F.substring(F.md5(p), 1, 16)))


def with_next(documents: DataFrame, added: dict[str, Column]) -> DataFrame:
    """The documents with the ``added`` columns and struct ``next``: ``text`` and those columns of the one that follows by ``doc_id``.

    The first follows the last. The added columns are computed where the texts
    have been dealt to, so they needn't travel with them.

    The ids are cut into ranges that begin at ids of the table. Each range is
    ordered by itself, and the first document of a range is also sent to the
    range before it. Rows without an id have no successor (NULL).
    """
    ids = documents.where("doc_id is not null")
    n = ids.count()
    ranges = max(1, min(MOST_RANGES, n // DOCUMENTS_PER_RANGE))
    cuts = ids.agg(F.percentile_approx("doc_id", [k / ranges for k in range(ranges)], 20 * ranges), F.min("doc_id")).first()
    starts = sorted({*(cuts[0] or []), cuts[1]}) if n else [0]
    known = F.array(*[F.lit(x).cast("long") for x in starts])
    own = F.size(F.filter(known, lambda start: start <= F.col("doc_id")))
    before = F.when(F.col("doc_id") == starts[0], len(starts)).otherwise(own - 1)
    homes = F.when(F.col("doc_id").isin(starts), F.array(own, before)).otherwise(F.array(own))
    placed = documents.select("*", F.posexplode(F.when(F.col("doc_id").isNull(), F.array(F.lit(-1))).otherwise(homes)).alias("guest", "range"))
    # Rows with one id keep a fixed order; a guest only serves as successor and comes last.
    placed = placed.repartition("range").withColumns(added)
    follows = f"lead(struct({', '.join(['text', *added])})) over (partition by range order by guest, doc_id, xxhash64(text))"
    return placed.withColumn("next", F.when(F.col("doc_id").isNotNull(), F.expr(follows))).where("guest = 0").drop("guest", "range")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document.

    ``near_edited`` is the likeness to the edited copy, ``near_next`` that to
    the next document.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    followed = with_next(documents, {"fingerprint": fingerprint(F.col("text"))})
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.coalesce(F.substring("next.text", F.lit(1), half), F.lit("")))
    return (
        followed.withColumn("n_chars", F.length("text"))
        .select("doc_id", "n_chars", "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
        .withColumns({"edited_sha256": F.sha2("edited", 256), "edited_fingerprint": fingerprint(F.col("edited"))})
        .select(
            "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint", "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            F.coalesce(likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"),
        )
    )
