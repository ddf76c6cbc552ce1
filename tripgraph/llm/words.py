"""Words and word shingles of whole texts, as numpy arrays of 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters,
which is what ``bytes.split`` yields. Lower-casing touches A-Z only, which is
what ``bytes.lower`` does.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.session import work_dir

MAX_CACHED_WORDS = 200_000
SHINGLE_WORDS = 5
_RNG = np.random.Generator(np.random.PCG64(20240501))
_ODD = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_release: Callable[[], None] | None = None


def keep_only(release: Callable[[], None]) -> None:
    """Drop what another operator keeps in this worker process, which Spark reuses from stage to stage.

    ``release`` drops what the caller keeps; it is called when another operator takes over.
    """
    global _release
    if _release is not release:
        if _release:
            _release()
            gc.collect()  # without these two, the process keeps much of what was freed
            pa.default_memory_pool().release_unused()
        _release = release


class _WordHashes(dict):
    """word -> 64-bit hash; emptied when it has grown to its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _forget_words() -> None:
    _HASHES.clear()


def word_hashes(words: list[bytes]) -> np.ndarray:
    keep_only(_forget_words)
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = hashes[:n] * _ODD[0]
    for k in range(1, size):
        out += hashes[k:k + n] * _ODD[k]
    out ^= out >> np.uint64(32)
    out *= _ODD[63]
    out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of the lower-cased text.

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; a null text or one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    if len(words) < size:
        return window_hashes(hashes, len(words)) ^ _ODD[len(words)]
    return np.unique(window_hashes(hashes, size))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, list | np.ndarray]]:
    """Runs of equal ``key`` in a stream of batches sorted by it, as columns by name."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if len(cuts) > 1:
            yield from _slices(table, cuts)
        rest = table.slice(cuts[-1])
    if rest is not None:
        yield from _slices(rest, [0, rest.num_rows])


def _slices(table: pa.Table, cuts: list[int]) -> Iterator[dict[str, list | np.ndarray]]:
    columns = {}
    for name in table.column_names:
        column = table.column(name)
        columns[name] = column.to_pylist() if pa.types.is_binary(column.type) else column.to_numpy()
    for a, b in zip(cuts, cuts[1:]):
        yield {name: column[a:b] for name, column in columns.items()}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs the unfinished step only.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
