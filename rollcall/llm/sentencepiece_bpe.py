"""SentencePiece BPE encoding and decoding of whole columns of text.

Gives the same ids as the sentencepiece library for BPE models with byte
fallback that keep white space as it is. All new words of a batch are merged
together in flat numpy arrays: each round finds the best pair of every word,
merges its occurrences from the left, and closes the gaps, until no pair is
left. A word that a task has met before is looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.text_arrays import WordCache, characters, flat_bytes, pieces, ragged
from rollcall.sources.tables import read_table

_NEVER = np.iinfo(np.int32).max
_MARK = "▁"  # stands for a blank in pieces


def packed(char: str) -> int:
    """A character's UTF-8 bytes as one integer, as in ``characters``."""
    return int.from_bytes(char.encode(), "little")


@dataclass
class PieceModel:
    """The vocabulary of a SentencePiece BPE model as arrays."""

    begin: int
    end: int
    char_codes: np.ndarray
    char_pieces: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_pieces: np.ndarray
    alone: np.ndarray
    byte_pieces: np.ndarray
    text_bytes: np.ndarray
    text_offsets: np.ndarray
    words: WordCache = field(default_factory=WordCache)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file; raises ``ValueError`` for one that changes white space or isn't BPE with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        sample = "  a \t b \n"
        if model.normalize(sample) != _MARK + sample.replace(" ", _MARK) or model.id_to_piece(model.piece_to_id("<0x00>")) != "<0x00>":
            raise ValueError(f"{path}: only models that keep white space and fall back to bytes are supported")
        size = model.vocab_size()
        plain = {model.id_to_piece(i): i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(_MARK in piece.lstrip(_MARK) or "\n" in piece for piece in plain if len(piece) > 1):
            raise ValueError(f"{path}: pieces that span words are not supported")
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        for piece, number in plain.items():
            for cut in range(1, len(piece)):
                left, right = plain.get(piece[:cut]), plain.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = number
        keys = np.array(sorted(pairs), np.int64)
        merged = np.array([pairs[k] for k in keys.tolist()], np.int32)
        # A piece whose merge makes a pair that is at least as good must be merged one occurrence at a time.
        alone = np.zeros(size, bool)
        for part in (keys // size, keys % size):
            alone[part[rank[merged] <= rank[part]]] = True
        chars = sorted((packed(piece), number) for piece, number in plain.items() if len(piece) == 1)
        texts = [b""] * size
        for piece, number in plain.items():
            texts[number] = piece.replace(_MARK, " ").encode()
        bytes_at = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        for value, number in enumerate(bytes_at):
            texts[number] = bytes([value])
        return cls(
            model.bos_id(), model.eos_id(), np.array([c for c, _ in chars], np.int64), np.array([n for _, n in chars], np.int32),
            keys, rank[merged].astype(np.int32), merged, alone, bytes_at,
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]),
        )

    def merge_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (spans of UTF-8 bytes), one after another, and how many each has."""
        codes, first = characters(data[ragged(starts, lengths)], np.cumsum(np.append(0, lengths)))
        codes = codes.astype(np.int64)
        codes[codes == 32] = packed(_MARK)
        size = len(self.alone)
        at = np.minimum(np.searchsorted(self.char_codes, codes), len(self.char_codes) - 1)
        # An unknown character keeps its bytes as a negative number until the end.
        symbols = np.where(self.char_codes[at] == codes, self.char_pieces[at], -codes - 1)
        word = np.repeat(np.arange(len(starts)), np.diff(first))
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def best(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys = np.where((left >= 0) & (right >= 0), left * size + right, -1)
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            hit = self.pair_keys[found] == keys
            return np.where(hit, self.pair_ranks[found], _NEVER), np.where(hit, self.pair_pieces[found], -1)

        def ranks(places: np.ndarray) -> None:
            inner = places[places < len(symbols) - 1]
            same = word[inner] == word[inner + 1]
            rank[places] = _NEVER
            rank[inner[same]], merged[inner[same]] = best(symbols[inner[same]], symbols[inner[same] + 1])

        rank, merged = np.full(len(symbols), _NEVER, np.int32), np.full(len(symbols), -1, np.int64)
        ranks(np.arange(len(symbols)))
        while len(symbols):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            counts = np.diff(begins, append=len(word))
            lowest = np.minimum.reduceat(rank, begins)
            if (lowest == _NEVER).any():
                over = np.repeat(lowest == _NEVER, counts)
                done.append((word[over], symbols[over]))
                word, symbols, rank, merged = word[~over], symbols[~over], rank[~over], merged[~over]
                counts, lowest = counts[lowest < _NEVER], lowest[lowest < _NEVER]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, counts))
            # Of occurrences that overlap, every second one goes, from the left.
            fresh = np.append(True, np.diff(chosen) > 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            first_of_word = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
            run = np.maximum(run, np.maximum.accumulate(np.where(first_of_word, np.arange(len(chosen)), 0)))
            single = np.logical_or.reduceat(self.alone[merged[chosen]], np.flatnonzero(first_of_word))
            single = np.repeat(single, np.diff(np.flatnonzero(first_of_word), append=len(chosen)))
            chosen = chosen[np.where(single, first_of_word, (np.arange(len(chosen)) - run) % 2 == 0)]
            symbols[chosen] = merged[chosen]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            place = (np.cumsum(keep) - 1)[chosen]
            word, symbols, rank, merged = word[keep], symbols[keep], rank[keep], merged[keep]
            changed = np.zeros(len(symbols) + 1, bool)
            changed[place] = changed[place - 1] = True
            ranks(np.flatnonzero(changed[:-1]))

        word, symbols = (np.concatenate([x[k] for x in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        strange = symbols < 0
        if strange.any():
            code = np.where(strange, -symbols - 1, 0)
            width = np.where(strange, 1 + (code > 0xFF) + (code > 0xFFFF) + (code > 0xFFFFFF), 1)
            byte = (np.repeat(code, width) >> (8 * ragged(np.zeros(len(width), np.int64), width))) & 0xFF
            symbols = np.where(np.repeat(strange, width), self.byte_pieces[byte], np.repeat(symbols, width))
            word = np.repeat(word, width)
        return symbols.astype(np.int32), np.bincount(word, minlength=len(starts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, and the ``n + 1`` offsets between texts."""
        texts = pc.replace_substring(texts, _MARK, " ")  # both become the same piece
        framed = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = flat_bytes(framed)
        blank, line = data == 32, data == 10
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        begins[1:-1] |= (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
        starts = np.flatnonzero(begins[:-1])
        ids, sizes = self.words.ids_of(data, starts, lambda begin, length: self.merge_words(data, begin, length))
        first = np.searchsorted(starts, offsets)
        sums = np.concatenate([[0], np.cumsum(sizes)])[first]
        ends = sums + 2 * np.arange(len(first))
        out = np.empty(ends[-1], np.int32)
        inside = np.ones(len(out), bool)
        inside[ends[:-1]] = inside[ends[1:] - 1] = False
        out[inside] = ids
        out[ends[:-1]], out[ends[1:] - 1] = self.begin, self.end
        return out, ends

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The text of each run of ids, in UTF-8; the blank that encoding puts in front is taken off."""
        sizes = np.diff(self.text_offsets)[ids]
        data = self.text_bytes[ragged(self.text_offsets[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        whole = data.tobytes()
        texts = [whole[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [(t[1:] if t[:1] == b" " else t).decode("utf-8", "replace").encode() for t in texts]


def model_in(folder: str | None = None) -> str:
    """Path of the model ``piece_bpe_32k.model`` in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """All columns of the documents with ``token_ids`` (array) and ``decoded``; columns of those names are replaced.

    ``token_ids`` has the begin and end ids. A NULL text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    documents = documents.drop("token_ids", "decoded")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, original in aligned_pieces(batch):
                ids, offsets = shared.value.encode(part.column(0))
                texts = shared.value.decode(ids, offsets)
                added = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.record_batch([*original.columns, *added], names=[*original.schema.names, "token_ids", "decoded"])

    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return documents.mapInArrow(encode, T.StructType([*documents.schema.fields, *added]))


def aligned_pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Pieces of the batch's texts, without NULLs, each with the original rows."""
    done = 0
    for piece in pieces([batch.select(["text"])], "text"):
        yield piece, batch.slice(done, piece.num_rows)
        done += piece.num_rows


def piece_round_trip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document, as counts and hashes of the ids and of the decoded text.

    Without a path, the model is the one that ``model_in`` finds.
    """
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    shared = spark.sparkContext.broadcast(PieceModel.load(model_path or model_in()))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for piece in pieces(batches, "text"):
            ids, offsets = shared.value.encode(piece.column(1))
            parts = [sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            texts = [sha256(t).hexdigest() for t in shared.value.decode(ids, offsets)]
            columns = [piece.column(0), pa.array(np.diff(offsets), pa.int64()), pa.array(parts), pa.array(texts)]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
