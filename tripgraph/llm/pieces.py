"""Encoding texts with a SentencePiece vocabulary, and decoding them again.

All pieces of the vocabulary sit in one Aho-Corasick automaton. It reads a text
once, and at every position its output links name all pieces that end there.
Each of them extends the best segmentation up to its own start:

* with a unigram vocabulary, the highest sum of piece scores wins (Viterbi);
* with a byte-pair vocabulary, scores rank merges and cannot be added. There, a
  segmentation is the one that merging yields exactly if merging any two
  neighbouring pieces' text yields these two again, so the piece that fits the
  last one before it wins. Exactly one does.

Characters outside the vocabulary become their UTF-8 bytes' pieces. Where no piece
can reach across, a text falls into words that are encoded separately and kept by
worker, up to a bound: before a word mark, and mostly between letters and other signs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import sentencepiece_model_pb2 as model_format

from tripgraph.llm.words import keep_only
from tripgraph.sources.tables import read_table

MARK = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
Ends = tuple[tuple[str, float], ...]
BYTE_PAIR = 2
NORMAL, BYTE = 1, 6
MAX_KEPT = 150_000
MAX_PAIRS = 500_000
NEVER = float("-inf")
MODEL = "piece_bpe_32k.model"


def words_of(pieces: Iterable[str]) -> re.Pattern:
    """What matches the words of a marked text, one after another: no piece has letters of two words.

    A run of letters is a word if no piece goes on with the sign after it, and a
    run of other signs if no piece goes on with a letter after its last one.
    """
    text = "\0".join(pieces)
    after = re.escape("".join(sorted(set(re.findall(f"(?<=[{LETTERS}])[^{LETTERS}\0]", text)))))
    before = re.escape("".join(sorted(set(re.findall(f"[^{LETTERS}\0](?=[{LETTERS}])", text)))))
    return re.compile(f"{MARK}*+[{LETTERS}]++(?![\0{after}])|{MARK}*+[^{MARK}{LETTERS}]++(?<![\0{before}])|{MARK}*[^{MARK}]+|{MARK}+")


class Vocabulary(dict):
    """word -> its piece ids as bytes of 32-bit integers; computed at first use.

    A word is first among the older ones, and is taken over when it occurs again,
    so the many that occur once push out no frequent word. At MAX_KEPT words,
    those taken over become the older ones.
    """

    def __init__(self, model: bytes):
        super().__init__()
        parsed = model_format.ModelProto.FromString(model)
        self.by_merging = parsed.trainer_spec.model_type == BYTE_PAIR
        self.text = [p.piece for p in parsed.pieces]
        self.score = [p.score for p in parsed.pieces]
        self.ids = {p.piece: k for k, p in enumerate(parsed.pieces) if p.type == NORMAL}
        self.rank = {piece: self.score[k] for piece, k in self.ids.items()}
        self.bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(parsed.pieces) if p.type == BYTE}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.unknown = next(k for k, p in enumerate(parsed.pieces) if p.type == 2)
        self.control = {k for k, p in enumerate(parsed.pieces) if p.type == 3}
        self.lowest = min(self.score[k] for k in self.ids.values()) - 10
        self.length = [len(p) for p in self.text]
        self.words = words_of(self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.automaton.add_word(piece, (k, len(piece)))
        self.automaton.make_automaton()
        self.older: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.built: dict[int, tuple[Ends, Ends] | None] = {}
        self.raw = pa.array([self._raw(k) for k in range(len(self.text))], pa.large_binary())

    def _raw(self, piece: int) -> bytes:
        """What a piece stands for in a text."""
        if piece in self.byte_of:
            return bytes([self.byte_of[piece]])
        if piece in self.control:
            return b""
        return " ⁇ ".encode() if piece == self.unknown else self.text[piece].replace(MARK, " ").encode()

    def ends(self, piece: int) -> tuple[Ends, Ends] | None:
        """How merging builds a piece: the parts that stand at its left and at its right end, one after another.

        Each comes with the score of the merge that takes it up. None if merging
        the piece's text (always the best-ranked neighbours, the leftmost of
        equals) does not end in one part.
        """
        parts, rank = [(sign, (), ()) for sign in self.text[piece]], self.rank.get
        while len(parts) > 1:
            ranks = [rank(a[0] + b[0], NEVER) for a, b in zip(parts, parts[1:])]
            if (best := max(ranks)) == NEVER:
                return None
            at = ranks.index(best)
            (left, lefts, _), (right, _, rights) = parts[at:at + 2]
            parts[at:at + 2] = [(left + right, (*lefts, (left, best)), (*rights, (right, best)))]
        whole, lefts, rights = parts[0]
        return (*lefts, (whole, NEVER)), (*rights, (whole, NEVER))

    def fits(self, before: int, piece: int) -> bool:
        """Whether merging keeps ``piece`` whole and apart from ``before`` (-1: from nothing).

        It does unless, at some time, the parts on both sides of the border make
        a better merge than those that take them up.
        """
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        for k in (before, piece):
            if k >= 0 and k not in self.built:
                self.built[k] = self.ends(k)
        self.pairs[before << 32 | piece] = known = self.built[piece] is not None and (before < 0 or self._apart(before, piece))
        return known

    def _apart(self, before: int, piece: int) -> bool:
        lefts, rights = iter(self.built[before][1]), iter(self.built[piece][0])
        (left, left_until), (right, right_until) = next(lefts), next(rights)
        while True:
            across = self.rank.get(left + right, NEVER)
            if across > left_until and across >= right_until:
                return False
            if left_until == right_until == NEVER:
                return True
            if left_until >= right_until:
                left, left_until = next(lefts)
            else:
                right, right_until = next(rights)

    def longest(self, word: str) -> list[int] | None:
        """The longest pieces one after another, if merging yields them; no other segmentation needs a look then."""
        out, at, before, known = [], 0, -1, self.pairs
        for end, (piece, length) in self.automaton.iter_long(word):
            fits = end + 1 - length == at and known.get(before << 32 | piece)
            if not fits and (fits is False or not self.fits(before, piece)):
                return None
            out.append(piece)
            at, before = end + 1, piece
        return out if at == len(word) else None

    def last_by_merging(self, word: str) -> list[int]:
        """For each position, the last piece of what stands before it; -1 stands for a character that no piece has."""
        last, known = [-1] * (len(word) + 1), self.pairs
        for end, (piece, length) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                fits = known.get(before << 32 | piece)
                if fits or fits is None and self.fits(before, piece):
                    last[end + 1] = piece
        return last

    def last_by_score(self, word: str) -> list[int]:
        """As ``last_by_merging``, for the segmentation of the highest score."""
        last, best, done = [-1] * (len(word) + 1), [0.0] * (len(word) + 1), 0
        for end, (piece, length) in self.automaton.iter(word):
            for k in range(done, end + 1):  # until a piece ends there, a character counts as unknown
                best[k + 1] = best[k] + self.lowest
            done = end + 1
            score = best[done - length] + self.score[piece]
            if score > best[done]:
                last[done], best[done] = piece, score
        return last

    def segmented(self, word: str) -> list[int]:
        """Piece ids of a word; -1 stands for a character that no piece has."""
        if self.by_merging and (found := self.longest(word)) is not None:
            return found
        last, at, out = self.last_by_merging(word) if self.by_merging else self.last_by_score(word), len(word), []
        while at:
            out.append(last[at])
            at -= self.length[last[at]] if last[at] >= 0 else 1
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        value = self.older.pop(word, None)
        if value is None:
            if len(self.older) >= MAX_KEPT:
                self.older.clear()
            value = self.older[word] = self.ids_of(word)
            return value
        if len(self) >= MAX_KEPT:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value

    def ids_of(self, word: str) -> bytes:
        ids = self.segmented(word)
        if -1 in ids:
            found, ids, at = ids, [], 0
            for piece in found:
                if piece >= 0:
                    ids.append(piece)
                    at += self.length[piece]
                else:
                    ids += [self.bytes.get(b, self.unknown) for b in word[at].encode("utf-8", "replace")]
                    at += 1
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        marked = (MARK + text.replace(" ", MARK)) if text else ""
        return b"".join(map(self.__getitem__, self.words.findall(marked)))

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The texts of rows of piece ids; null for null."""
        parts = self.raw.take(rows.flatten())
        ends = np.cumsum([0, *pc.list_value_length(rows).fill_null(0).to_numpy()])
        starts = np.frombuffer(parts.buffers()[1], np.int64)[ends] if len(parts) else np.zeros(len(rows) + 1, np.int64)
        # the pieces' bytes lie one behind the other, so a text is a stretch of them
        whole = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(starts), parts.buffers()[2]])
        try:
            texts = whole.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces need not add up to characters
            texts = pa.array([t.decode("utf-8", "replace") for t in whole.to_pylist()], pa.string())
        return pc.if_else(rows.is_valid(), pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1), None)


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _forget_pieces() -> None:
    _loaded.cache_clear()


def vocabulary(model: bytes) -> Vocabulary:
    """One per worker process, until another operator takes it over."""
    keep_only(_forget_pieces)
    return _loaded(model)


def read_model(path: str | None = None) -> bytes:
    """The file at ``path``; by default MODEL in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """The piece ids of a text column; null for null, empty for an empty text."""
    @F.arrow_udf(ArrayType(IntegerType(), False))
    def encode(texts: pa.Array) -> pa.Array:
        own = vocabulary(model)
        parts = [None if t is None else own.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(p or b"") // 4 for p in parts)])
        values = pa.array(np.frombuffer(b"".join(p or b"" for p in parts), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array([p is None for p in parts], pa.bool_()))

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of a column of piece ids; null for null."""
    @F.arrow_udf(StringType())
    def decode(rows: pa.Array) -> pa.Array:
        return vocabulary(model).decode(rows)

    return decode(ids)


def encoded_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with the columns ``piece_ids`` and ``n_pieces``, which replace any of that name."""
    ids = docs.select(F.struct("*").alias("row"), encoded(F.col("text"), read_model(path)).alias("ids"))
    kept = [c for c in docs.columns if c not in ("piece_ids", "n_pieces")]
    return ids.select(*(F.col(f"row.`{c}`") for c in kept), F.col("ids").alias("piece_ids"), F.size("ids").alias("n_pieces"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its piece ids, how many they are, and whether they decode to its text again."""
    model = read_model()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", "text", encoded(F.col("text"), model).alias("piece_ids"))
    return ids.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                      (decoded(F.col("piece_ids"), model) == F.col("text")).alias("same_text"))
