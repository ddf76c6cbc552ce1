"""Counting a text's tokens under a byte-level byte-pair vocabulary, without encoding it.

A text falls into pretokens: a contraction's end, or letters, digits or other
signs with the space before them, or white space. A pretoken starts as one
symbol for each UTF-8 byte, in a linked list. A heap holds its mergeable
neighbours by rank; the lowest rank, leftmost first, is merged until none is
left. Each merge takes one symbol away, so symbols minus merges is the count,
and no token id is ever looked up. The heap keeps a text without any space
at n log n steps.

Pretokens repeat a lot, so each worker process keeps the counts of those met lately.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripgraph.llm.words import keep_only
from tripgraph.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
#: Pretokens of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PRETOKEN = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
LONGEST_KEPT = 48
MOST_KEPT = 200_000


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary file: printable ones for themselves, the rest from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenCounter(dict):
    """pretoken -> its number of tokens.

    Two generations of at most MOST_KEPT short pretokens are kept: a full one
    becomes the older, and what is met again moves to the newer. Frequent
    pretokens thus stay, and memory is bounded.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__()
        parsed = json.loads(vocabulary)
        model, split = parsed["model"], parsed.get("pre_tokenizer") or {}
        odd = [name for name in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges", "dropout") if model.get(name)]
        if (model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or parsed.get("normalizer") or odd):
            raise ValueError("not a plain byte-level byte-pair vocabulary")
        added = parsed.get("added_tokens", [])
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take white space or whole words are not supported")
        contents = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, contents))) if contents else None
        numbers = byte_signs()
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = numbers.setdefault(left + right, len(numbers))
            self.merges.setdefault(numbers[left] << 32 | numbers[right], (rank, merged))
        self.older: dict[str, int] = {}

    def merged_count(self, raw: bytes) -> int:
        """Symbols left when the bytes of one pretoken are merged as far as possible."""
        merges, symbols, end = self.merges, list(raw), len(raw)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [found[0] << 32 | at for at in range(end - 1) if (found := merges.get(symbols[at] << 32 | symbols[at + 1]))]
        heapify(heap)
        left = end
        while heap:
            entry = heappop(heap)
            at = entry & 0xFFFFFFFF
            other = after[at]
            if symbols[at] < 0 or other == end:
                continue
            found = merges.get(symbols[at] << 32 | symbols[other])
            if not found or found[0] != entry >> 32:
                continue  # one of the two has been merged with another symbol since
            symbols[at], symbols[other] = found[1], -1
            left -= 1
            after[at] = following = after[other]
            if following < end:
                before[following] = at
                if found := merges.get(symbols[at] << 32 | symbols[following]):
                    heappush(heap, found[0] << 32 | at)
            if (previous := before[at]) >= 0 and (found := merges.get(symbols[previous] << 32 | symbols[at])):
                heappush(heap, found[0] << 32 | previous)
        return left

    def __missing__(self, pretoken: str) -> int:
        count = self.older.get(pretoken)
        if count is None:
            count = self.merged_count(pretoken.encode("utf-8", "replace"))
        if len(pretoken) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.older = dict(self)
                self.clear()
            self[pretoken] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text; an added token standing in it counts as one. 0 for null or empty."""
        if not text:
            return 0
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PRETOKEN.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def _loaded(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def _forget_counts() -> None:
    _loaded.cache_clear()


def counter(vocabulary: bytes) -> TokenCounter:
    """One per worker process, until another operator takes it over."""
    keep_only(_forget_counts)
    return _loaded(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """The file at ``path``; by default VOCABULARY in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def token_count(text: Column, vocabulary: bytes) -> Column:
    """The number of tokens of a text column, as a long; 0 for null."""
    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        own = counter(vocabulary)
        return pa.array([own.count(text.as_py()) for text in texts], pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its size in bytes and tokens, and whether it exceeds a context of LIMIT tokens.

    Rows repeat if documents do; a null text has no bytes and no tokens.
    """
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          token_count(F.col("text"), read_vocabulary()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
