"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written by the rules. A semi-Markov conditional random
field finds what isn't: numbers with other separators, addresses with ``[at]``. It
scores whole candidate spans by their digits, groups and marks, and dynamic
programming picks the spans and kinds of a passage together. It learns from the
patterns' own finds in a sample of the corpus, and from made-up passages that show
the same data in disguise beside dates, prices and other everyday numbers.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import pieces
from rollcall.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Documents that the field learns from, and passages taken from them at most.
SAMPLE_DOCUMENTS = 5_000
SAMPLE_PASSAGES = 1_000
#: Made-up passages to learn from.
MADE_PASSAGES = 1_500
#: A span has at most so many tokens, and a token so many characters.
SPAN_TOKENS = 7
TOKEN_LENGTH = 80
#: Longer passages are left out of training.
TRAINING_TOKENS = 10

# --- fixed patterns -------------------------------------------------------------------

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")


def passes_luhn(digits: str) -> bool:
    """True if the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_octet(number: str) -> bool:
    short = number.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: ``kind``, start and end in characters, by kind and start."""
    spans = [("email", *place) for place in find_emails(text)]
    spans += [("ip", *m.span()) for m in FOUR_NUMBERS.finditer(text) if all(map(is_octet, m.groups()))]
    for kind, pattern, least, most in (("card", DIGIT_RUN, 16, 19), ("phone", INTERNATIONAL, 8, 15)):
        for match in pattern.finditer(text):
            digits = "".join(DIGITS.findall(match.group()))
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *match.span()))
    return spans


# --- passages and candidate spans ------------------------------------------------------

WORDED = re.compile(r"\s*[\[({](at|dot)[\])}]\s*", re.IGNORECASE)
MARK = re.compile(r"[0-9@]|[\[({](?:at|dot)[\])}]", re.IGNORECASE)
TOKEN_END = re.compile(r"\s|$")
BEFORE_SPAN = "!\"#$%&'*,-./:;<=>?@[\\]^_`{|}~)"
AFTER_SPAN = "!\"#$%&'*,-./:;<=>?@[\\]^_`{|}~(+"
PLAIN_MARKS = frozenset(".-+()/:, @_")


def token_at(text: str, place: int, floor: int) -> tuple[int, int]:
    """The token around ``place``, from ``floor`` on at the earliest."""
    start = place
    while start > floor and not text[start - 1].isspace():
        start -= 1
    return start, TOKEN_END.search(text, place).start()


def marked_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Tokens that hold a digit or an ``@``, or stand beside a lone ``@``, ``[at]`` or ``[dot]``."""
    place = 0
    while mark := MARK.search(text, place):
        start, end = token_at(text, mark.start(), place)
        lone = text[start:end] == "@" or WORDED.fullmatch(text, start, end)
        if lone and start - 2 >= place and not text[start - 2].isspace():
            yield token_at(text, start - 2, place)
        yield start, end
        place = end
        if lone and end + 1 < len(text) and not text[end + 1].isspace():
            yield token_at(text, end + 1, end + 1)
            place = TOKEN_END.search(text, end + 1).start()


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of marked tokens with at most two characters between them."""
    run: list[tuple[int, int]] = []
    for start, end in marked_tokens(text):
        too_long = end - start > TOKEN_LENGTH
        if run and (too_long or start - run[-1][1] > 2):
            yield run
            run = []
        if not too_long:
            run.append((start, end))
    if run:
        yield run


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the marks around it that belong to the sentence."""
    inner = text[start:end].lstrip(BEFORE_SPAN)
    return end - len(inner), end - len(inner) + len(inner.rstrip(AFTER_SPAN))


@lru_cache(maxsize=100_000)
def span_features(span: str, n_tokens: int) -> tuple[str, ...]:
    """What a candidate span looks like as a whole; none if it can't be personal data (under four digits and no ``@``)."""
    span = WORDED.sub(lambda m: "@" if m.group(1).lower() == "at" else ".", span)
    groups = DIGITS.findall(span)
    digits = "".join(groups)
    if len(digits) < 4 and "@" not in span:
        return ()
    letters = any(c.isalpha() for c in span)
    found = [f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}", f"tokens {n_tokens}"]
    found += ["has " + (c if c in PLAIN_MARKS else "other mark") for c in set(span) if not c.isalnum()]
    if letters:
        found.append("letters")
    else:
        found.append("shape " + " ".join(str(len(g)) for g in groups[:6]))
        found.append("ends in " + " ".join(str(len(g)) for g in groups[-2:]))
    if span.startswith("+"):
        found.append("starts with +")
    if 16 <= len(digits) <= 19 and not letters:
        found.append("check digit right" if passes_luhn(digits) else "check digit wrong")
    if len(groups) == 4 and not letters and all(map(is_octet, groups)):
        found.append("four octets")
    if span.count("@") == 1 and re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\W\d_]{2,}", span):
        found.append("address")
    return tuple(sorted(set(found)))


# --- the conditional random field --------------------------------------------------------


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class SpanField:
    """Weights of span features for each kind, and of one label following another (0: outside, then the kinds)."""

    weights: dict[str, list[float]]
    follow: list[list[float]]

    def spans(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The best division of a passage: its spans with their kinds."""
        labels = range(len(KINDS) + 1)
        best, back, enter = [[0.0] + [-1e9] * len(KINDS)], [[]], []
        for end in range(1, len(tokens) + 1):
            before = best[end - 1]
            enter.append([max((before[y] + self.follow[y][k], y) for y in labels) for k in labels])
            row = [(enter[-1][0][0], 1, enter[-1][0][1])] + [(-1e9, 1, 0)] * len(KINDS)
            for size in range(1, min(SPAN_TOKENS, end) + 1):
                a, b = trimmed(text, tokens[end - size][0], tokens[end - 1][1])
                features = span_features(text[a:b], size)
                if not features:
                    continue
                known = [self.weights[f] for f in features if f in self.weights]
                for k in range(1, len(KINDS) + 1):
                    value, y = enter[end - size][k]
                    row[k] = max(row[k], (value + sum(w[k - 1] for w in known), size, y))
            best.append([r[0] for r in row])
            back.append([r[1:] for r in row])
        found, end = [], len(tokens)
        label = max(labels, key=lambda y: best[end][y])
        while end:
            size, earlier = back[end][label]
            if label:
                found.append((KINDS[label - 1], *trimmed(text, tokens[end - size][0], tokens[end - 1][1])))
            end, label = end - size, earlier
        return found[::-1]


def train_span_field(examples: list[tuple[str, list[Span]]], rounds: int = 120, rate: float = 0.3, decay: float = 1e-4) -> SpanField:
    """Fit the field to passages with their true spans, by the likelihood of the whole division of each passage."""
    names: dict[str, int] = {}
    where, which, truth = [], [], []  # places (passage, first token, tokens) of the candidates, their features, true kinds
    sizes, labels = [], []
    for text, spans in examples:
        tokens = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
        if not 0 < len(tokens) <= TRAINING_TOKENS:
            continue
        true = {(a, b): KINDS.index(kind) for kind, a, b in spans}
        label = [0] * len(tokens)
        for i in range(len(tokens)):
            for size in range(1, min(SPAN_TOKENS, len(tokens) - i) + 1):
                place = trimmed(text, tokens[i][0], tokens[i + size - 1][1])
                features = span_features(text[slice(*place)], size)
                if features:
                    kind = true.get(place, -1) if not any(label[i : i + size]) else -1
                    if kind >= 0:
                        label[i : i + size] = [kind + 1] + [-1] * (size - 1)
                    which += [(len(where), names.setdefault(f, len(names))) for f in features]
                    where.append((len(sizes), i, size - 1))
                    truth.append(kind)
        labels.append([y for y in label if y >= 0])
        sizes.append(len(tokens))
    n, places, kinds = np.array(sizes), tuple(np.array(where).T), len(KINDS)
    candidate, feature = np.array(which).T
    gold = np.eye(kinds + 1)[np.array(truth)][:, :kinds]
    steps = np.zeros((kinds + 1, kinds + 1))
    for label in labels:
        np.add.at(steps, ([0, *label[:-1]], label), 1)

    weights, follow = np.zeros((len(names), kinds)), np.zeros((kinds + 1, kinds + 1))
    seen_w, seen_f = np.full(weights.shape, 1e-8), np.full(follow.shape, 1e-8)
    rows, longest = np.arange(len(n)), int(n.max())
    for _ in range(rounds):
        score = np.full((len(n), longest, SPAN_TOKENS, kinds), -1e9)
        score[places] = np.stack([np.bincount(candidate, weights[feature, k], len(truth)) for k in range(kinds)], 1)
        ahead = np.full((len(n), longest + 1, kinds + 1), -1e9)
        ahead[:, 0, 0] = 0
        enter = np.zeros((len(n), longest, kinds + 1))
        for end in range(1, longest + 1):
            enter[:, end - 1] = log_sum(ahead[:, end - 1, :, None] + follow, 1)
            ahead[:, end, 0] = enter[:, end - 1, 0]
            ahead[:, end, 1:] = log_sum(np.stack([enter[:, end - s, 1:] + score[:, end - s, s - 1] for s in range(1, min(SPAN_TOKENS, end) + 1)]), 0)
        total = log_sum(ahead[rows, n], 1)
        behind = np.full((len(n), longest + 1, kinds + 1), -1e9)
        behind[rows, n] = 0
        expected = np.zeros(follow.shape)
        for i in range(longest - 1, -1, -1):
            inside = i < n
            spans = log_sum(np.stack([score[:, i, s - 1] + behind[:, i + s, 1:] for s in range(1, min(SPAN_TOKENS, longest - i) + 1)]), 0)
            leave = np.concatenate([behind[:, i + 1, :1], spans], 1)
            joint = ahead[:, i, :, None] + follow + leave[:, None, :]
            expected += np.exp(joint - total[:, None, None])[inside].sum(0)
            behind[inside, i] = log_sum(follow + leave[:, None, :], 2)[inside]
        passage, first, size = places
        chance = np.exp(enter[passage, first, 1:] + score[places] + behind[passage, first + size + 1, 1:] - total[passage, None])
        pull = (gold - chance) / len(n)
        slope = np.stack([np.bincount(feature, pull[candidate, k], len(names)) for k in range(kinds)], 1) - decay * weights
        turn = (steps - expected) / len(n) - decay * follow
        seen_w += slope**2
        seen_f += turn**2
        weights += rate * slope / np.sqrt(seen_w)
        follow += rate * turn / np.sqrt(seen_f)
    return SpanField({f: weights[k].tolist() for f, k in names.items()}, follow.tolist())


def made_passages(count: int = MADE_PASSAGES, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Made-up passages to learn from: personal data in plain form and in disguise, and everyday numbers without any."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    def card() -> str:
        number = draw.choice("3456") + digits(14)
        return next(number + d for d in "0123456789" if passes_luhn(number + d))

    def word() -> str:
        return "".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randint(2, 8)))

    def email() -> str:
        at = draw.choice(["@", " [at] ", "(at)", " (at) ", "[at]", " @ "])
        dot = "." if "@" in at else draw.choice([".", " [dot] ", "(dot)", " (dot) "])
        return word() + draw.choice(["", "." + word(), digits(2)]) + at + word() + dot + draw.choice(["com", "org", "net", "de", "info"])

    def ip() -> str:
        return draw.choice([".", ".", "[.]", "(.)", ". "]).join(str(draw.randint(0, 255)) for _ in range(4))

    def spaced_card() -> str:
        number, mark = card(), draw.choice(["", " ", "-", ".", "/", " - "])
        return mark.join(number[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        area, middle, last = digits(3), digits(3), digits(4)
        mark = draw.choice(["-", ".", " ", "/", " - "])
        country = draw.choice(["", "+1 ", "+1 ", f"+{digits(2)} ", f"00{digits(2)} ", "1-"])
        return country + draw.choice([f"({area}) {middle}-{last}", f"({area}) {middle}{mark}{last}", f"{area}{mark}{middle}{mark}{last}"])

    def everyday() -> str:
        day, month, year = f"{draw.randint(1, 28):02}", f"{draw.randint(1, 12):02}", str(draw.randint(1900, 2030))
        wrong = card()
        wrong = wrong[:-1] + str((int(wrong[-1]) + draw.randint(1, 9)) % 10)
        return draw.choice([
            f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{month}-{day} {day}:{month}:30",
            f"{draw.randint(1, 999)},{digits(3)}.{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(2)}", f"{year}-{int(year) + 5}",
            f"{digits(3)} {digits(3)} {digits(3)}", digits(draw.randint(4, 15)), digits(draw.randint(20, 30)), wrong, wrong,
            " ".join(wrong[k : k + 4] for k in range(0, 16, 4)), f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}",
            f"{digits(2)}.{digits(4)}, {digits(1)}.{digits(4)}", f"{year} {year} {year}", f"{digits(4)}{word()}{digits(5)}", f"@{word()}{digits(4)}",
            f"{word()} [at] {word()}", f"{word()} @ {word()}", f"{digits(2)}:{digits(2)}:{digits(2)}", f"{digits(5)}-{digits(4)}", " ".join(digits(draw.randint(1, 5)) for _ in range(6)),
        ])

    out = []
    for k in range(count):
        if k % 2:
            out.append((everyday(), []))
            continue
        kind, make = list(zip(KINDS, (email, ip, spaced_card, phone), strict=True))[k // 2 % len(KINDS)]
        text = make()
        if draw.random() < 0.3:  # a mark after every word, as some exports leave them
            text = re.sub(r"(?<=\S)(?=\s|$)", draw.choice(["!!", "#", "%%%", "***", "&"]), text)
        before = draw.choice(["", "", "", everyday().split(" ")[0] + " "])
        out.append((before + text, [(kind, *trimmed(before + text, len(before), len(before + text)))]))
    return out


def sample_passages(documents: DataFrame, n_documents: int = SAMPLE_DOCUMENTS, n_passages: int = SAMPLE_PASSAGES) -> list[tuple[str, list[Span]]]:
    """Passages of about ``n_documents`` documents, picked by a hash of the text, with what the fixed patterns find in them."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                spans = pattern_spans(text)
                for tokens in passages(text):
                    start, end = tokens[0][0], tokens[-1][1]
                    if len(tokens) <= TRAINING_TOKENS and DIGITS.search(text, start, end):
                        inside = [f"{kind}:{a - start}:{b - start}" for kind, a, b in spans if start <= a and b <= end]
                        found.append((text[start:end], ",".join(inside)))
            if found:
                yield pa.record_batch([pa.array(x, pa.string()) for x in zip(*found, strict=True)], names=["passage", "spans"])

    share = n_documents / max(1, documents.count())
    drawn = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    rows = drawn.mapInArrow(extract, "passage string, spans string").distinct().orderBy(F.xxhash64("passage"), "spans").limit(n_passages).collect()
    parts = [[s.split(":") for s in row["spans"].split(",") if s] for row in rows]
    return [(row["passage"], [(kind, int(a), int(b)) for kind, a, b in spans]) for row, spans in zip(rows, parts, strict=True)]


# --- the operator ------------------------------------------------------------------------------


def all_spans(text: str, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """Spans of the fixed patterns (True), and those that the field adds beside them (False)."""
    base = pattern_spans(text)
    covered = sorted((a, b) for _, a, b in base)
    found = [(*span, True) for span in base]
    at = 0
    for tokens in passages(text):
        while at < len(covered) and covered[at][1] <= tokens[0][0]:
            at += 1
        near = [place for place in covered[at : at + 2 * len(tokens)] if place[0] < tokens[-1][1]]
        if all(any(a < end and start < b for a, b in near) for start, end in tokens):
            continue
        found += [(kind, a, b, False) for kind, a, b in field.spans(text, tokens) if not any(x < b and a < y for x, y in near)]
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(documents: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start, end (in characters, end exclusive) and ``by_pattern``.

    Spans are in order of ``KINDS``, then start. NULL and empty texts have none;
    rows that repeat a ``doc_id`` are searched by themselves, and other columns
    are ignored. Tokens of over ``TOKEN_LENGTH`` characters are left to the fixed
    patterns, which read texts of any length.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    names = ["kind", "start", "end", "by_pattern"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.bool_()]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [all_spans(text.as_py(), shared.value) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)])
            columns = list(zip(*(span for spans in found for span in spans), strict=True)) or [()] * len(names)
            spans = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents.

    Returns ``doc_id``, how many e-mail addresses, IP addresses, card and phone
    numbers the fixed patterns find, the SHA-256 of those spans as text, and all
    ``spans`` as text, those of the trained field included.
    """
    documents = read_table(spark, tables_dir, "documents")
    field = train_span_field(made_passages() + sample_passages(documents))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    counts = [F.size(F.filter(base, count(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(documents, field).select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
