"""Texts of an Arrow batch as flat numpy arrays: bytes, characters, words and their hashes.

Tasks that read whole texts work on these arrays instead of looping over
Python strings. A batch is cut into pieces of bounded size first, so that a
run of very long documents doesn't fill a worker's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. A longer document is handled alone.
PIECE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one (the finishing steps of splitmix64)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that column ``text`` of each holds about ``limit`` bytes at most; NULL texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.schema.get_field_index(text)
        batch = batch.set_column(column, text, pc.fill_null(batch.column(column), ""))
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the ``n + 1`` offsets at which each begins and the last ends."""
    texts = pc.cast(texts, pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a blank or one of the control characters 9 to 13."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, a longest run of bytes that aren't white space within one text."""
    inside = ~is_space(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts_of_texts] = inside[starts_of_texts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[starts_of_texts[1:] - 1] = inside[starts_of_texts[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans must be sorted, not empty and not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    inside = data[np.repeat(starts, lengths) + place]
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER, np.uint64))
    letters = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    return mix(np.add.reduceat(letters[inside] * powers[place], firsts) + lengths.astype(np.uint64))


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character's UTF-8 bytes as one integer, and the texts' offsets counted in characters."""
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    codes = data[at].astype(np.uint32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    more = np.concatenate([~begins, np.zeros(3, bool)])
    going = np.ones(len(at), bool)
    for step in (1, 2, 3):
        going &= more[at + step]
        if not going.any():
            break
        codes[going] |= padded[at[going] + step].astype(np.uint32) << np.uint32(8 * step)
    return codes, np.searchsorted(at, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of all spans, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class WordCache:
    """The token ids of the words that a task has met, by their hashes."""

    def __init__(self, limit: int = 2_000_000) -> None:
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.known, self.begin = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def ids_of(
        self, data: np.ndarray, starts: np.ndarray, make: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words that begin at ``starts`` and fill ``data``, and how many each word has.

        ``make`` gives the same for the starts and lengths of new words. Beyond
        ``limit`` words the cache starts afresh.
        """
        lengths = np.diff(starts, append=len(data))
        prints, example, which = np.unique(span_hashes(data, starts, starts + lengths), return_index=True, return_inverse=True)
        if len(self.known) > self.limit:
            self.clear()
        at = np.searchsorted(self.known, prints)
        new = np.ones(len(prints), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != prints[inside]
        if new.any():
            made, sizes = make(starts[example[new]], lengths[example[new]])
            self.known = np.insert(self.known, at[new], prints[new])
            self.begin = np.insert(self.begin, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.count = np.insert(self.count, at[new], sizes)
            self.ids = np.concatenate([self.ids, made])
            at = np.searchsorted(self.known, prints)
        sizes = self.count[at][which]
        return self.ids[ragged(self.begin[at][which], sizes)], sizes


#: ASCII marks that end a word in ``word_ngrams``; others, such as ``@`` or ``*``, may stand for a letter.
WORD_ENDS = frozenset(b' \t\n\v\f\r.,;:?!"()[]{}|')


def word_ngrams(
    texts: pa.Array, sizes: Iterable[int], buckets: int
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Hashed character n-grams of lower-case words, with the word's two ends counted as characters.

    Returns the text of each word (as its index), the word of each character,
    and for every size the places of the n-grams' second characters with their
    buckets. ``buckets`` is a power of two.
    """
    framed = pc.binary_join_element_wise("\n", pc.utf8_lower(texts), "")
    data, offsets = flat_bytes(framed)
    codes, starts = characters(np.append(data, np.uint8(10)), offsets)
    ends = np.isin(codes, np.fromiter(WORD_ENDS, np.uint32))
    codes = np.where(ends, np.uint32(0), codes)
    first = ends[:-1] & ~ends[1:]
    word = np.cumsum(np.concatenate([[False], first])) - 1
    text_of_word = np.searchsorted(starts, np.flatnonzero(first), side="right") - 1

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        spread = codes.astype(np.uint64) * _MULTIPLIER
        shift = np.uint64(64 - int(buckets).bit_length() + 1)
        for size in sizes:
            n = len(codes) - size + 1
            if n <= 0:
                continue
            inside = ~ends[1 : n + 1]
            value = spread[:n].copy()
            for step in range(1, size):
                value *= np.uint64(0xD6E8FEB86659FD93)
                value += spread[step : step + n]
                if 1 < step < size - 1:
                    inside &= ~ends[step : step + n]
            at = np.flatnonzero(inside)
            value = value[at] ^ (value[at] >> np.uint64(29))
            yield at + 1, ((value * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(size)) >> shift).astype(np.int64)

    return text_of_word, word, grams()
