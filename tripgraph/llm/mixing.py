"""Mixing sources to target weights.

Each source's documents, one after another, form a line of words that is packed
into blocks of BLOCK words. A source's target says how many slots of the mix its
blocks fill. Each source has its own pseudorandom permutation of its blocks for
each time round, which tells every block the slots it fills.
No block is taken more than ``MOST`` times, so no document is either.

Places in a line come from two levels of sums: documents fall into buckets by a
hash, buckets are summed before they are ordered, and each bucket is ordered on
its own. A source with a third of all rows is thus spread over many tasks.
An output shard is a range of buckets of all sources, so documents are dealt to
shards at random. The move that brings a document to its bucket is then the only
one that its text makes: blocks are cut, repeated and shuffled in their shard.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tripgraph.llm.words import stored
from tripgraph.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
BLOCK = 128
SHARD_BLOCKS = 8192
BUCKETS = 1024


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(t.encode("utf-8", "replace").split()) if t else 0 for t in texts.to_pylist()], pa.int64())


@lru_cache(maxsize=BLOCK + 1)
def _run(words: int) -> re.Pattern:
    return re.compile(r"[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,%d}" % words)


def cut(text: str, start: int) -> list[str]:
    """``text`` cut where blocks end, if its first word has the place ``start`` in the line."""
    out, at, room = [], 0, BLOCK - start % BLOCK
    while match := _run(room).match(text, at):
        out.append(match.group())
        at, room = match.end(), BLOCK
    return out


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(places: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where the permutation of 0..size-1 that belongs to a key puts each place: a Feistel network, repeated until it is below size."""
    out, todo = places.astype(np.uint64), np.arange(len(places))
    sizes, keys = sizes.astype(np.uint64), _scrambled(keys.astype(np.uint64) + np.uint64(1))
    half = np.maximum(1, (np.frexp((sizes - np.uint64(1)).astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for k in range(4):
            left, right = right, left ^ (_scrambled(_scrambled(right + np.uint64(k << 40)) ^ keys[todo]) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= sizes[todo]]
    return out.astype(np.int64)


def filled_slots(line: np.ndarray, block: np.ndarray, blocks: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the source's slots that each block fills, at most one for each time round: how many, and all in order."""
    rounds = np.stack([k * blocks + permuted(block, blocks, line * MOST + k) for k in range(MOST)], 1)
    taken = rounds < slots[:, None]
    return taken.sum(1), rounds[taken]


@F.arrow_udf(ArrayType(StructType([StructField("part", StringType()), StructField("slots", ArrayType(LongType()))])))
def dealt_parts(texts: pa.Array, start: pa.Array, line: pa.Array, blocks: pa.Array, slots: pa.Array) -> pa.Array:
    """Each text's parts in the blocks of its source's line, with the slots that these blocks fill.

    One function does both, since a task keeps a Python process, with all its memory, for each function that waits for another's rows.
    """
    start, line, blocks, slots = (c.to_numpy(zero_copy_only=False) for c in (start, line, blocks, slots))
    parts = [cut(t or "", s) for t, s in zip(texts.to_pylist(), start.tolist(), strict=True)]
    counts = np.array([len(p) for p in parts], np.int64)
    ends = _ends(counts)
    nth = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    filled, numbers = filled_slots(np.repeat(line, counts), np.repeat(start // BLOCK, counts) + nth, np.repeat(blocks, counts), np.repeat(slots, counts))
    dealt = pa.StructArray.from_arrays([pa.array(chain.from_iterable(parts), pa.string()), pa.ListArray.from_arrays(_ends(filled), numbers)],
                                       names=["part", "slots"])
    return pa.ListArray.from_arrays(ends, dealt)


def _ends(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], counts.cumsum()]).astype(np.int32)


def targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, line, target) from (source, source_size), one row for each source.

    ``line`` numbers the sources by code point, null last. Weights repeat in that
    order. The targets share SHARE of all words by weight; none exceeds MOST times
    its source, and the excess goes to the others by weight. In the order of
    size per weight, the sources held at their limit come first, which gives the
    common level from running sums.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    weighed = (sizes.withColumn("line", F.row_number().over(everything) - 1)
               .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), F.col("line") % len(WEIGHTS)))
               .withColumn("limit", F.lit(float(MOST)) * F.col("source_size")))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "line")
    before, whole = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = SHARE * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = rest / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    held = weighed.withColumn("level", level).withColumn("free", F.col("limit") >= F.col("level") * F.col("weight"))
    common = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(whole)
    return (held.withColumn("common", common)
            .select("source", "source_size", "line", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target")))


def placed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` (doc_id, text, source) with their places in their sources' lines, and the targets.

    Returns ((row, doc_id, size, line, start, blocks, slots, shard), (source, source_size, line, target)); ``blocks``
    and ``slots`` are the numbers of those of the row's source. A shard's rows are in one partition.
    """
    sized = docs.select(F.struct("*").alias("row"), "source", "doc_id", word_count("text").alias("size"),
                        F.xxhash64("text").alias("tie")).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(BUCKETS)).cast("int"))
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "buckets")
    goals = stored(targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size"))), "targets")
    dealt = slots(goals)
    shards = min(BUCKETS, max(1, math.ceil((dealt.agg(F.sum("slots")).first()[0] or 0) / SHARD_BLOCKS)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # each bucket of a source begins with a row that is as long as all buckets before it; joining these would move the texts again
    heads = (buckets.withColumn("size", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .join(dealt.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
             .select("source", "bucket", "size", F.struct("line", "blocks", "slots").alias("head")))
    lines = Window.partitionBy("shard", "source", "bucket").orderBy("is_doc", "doc_id", "tie")
    rows = (sized.unionByName(heads, allowMissingColumns=True).withColumn("is_doc", F.col("head").isNull())
            .withColumn("shard", F.floor(F.col("bucket") * shards / BUCKETS)).repartition("shard")
            .withColumn("start", F.sum("size").over(lines.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("known", F.first("head", ignorenulls=True).over(lines.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where("is_doc").select("row", "doc_id", "size", "known.line", "start", "known.blocks", "known.slots", "shard"))
    return rows, goals


def slots(goals: DataFrame) -> DataFrame:
    """(source, line, blocks, slots): how many blocks a source has and the mix takes of it."""
    blocks = F.ceil(F.col("source_size") / BLOCK)
    taken = F.when(F.col("source_size") > 0, F.least(F.round(F.col("target") / F.col("source_size") * blocks).cast("bigint"), blocks * MOST)).otherwise(0)
    return goals.select("source", "line", blocks.alias("blocks"), taken.alias("slots"))


def mixed_parts(rows: DataFrame) -> DataFrame:
    """(row, line, start, part) of placed ``rows``: each document's part of each taken block.

    A shard's rows follow each other in one partition, its blocks in random order.
    """
    parts = rows.where("size > 0").select(F.col("row").dropFields("text").alias("row"), "line", "start", "shard",
                                          F.inline(dealt_parts("row.text", "start", "line", "blocks", "slots")))
    return (parts.withColumn("slot", F.explode("slots"))
            .sortWithinPartitions("shard", F.xxhash64("slot", "line"), "line", "slot", "start")
            .select("row", "line", "start", "part"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source, ...): one row for each document's part of each taken block.

    A row has the columns of its document, with ``text`` (and ``n_chars``, if
    there) of that part. Rows are grouped by output shard and in random order
    within it. Documents without words give none.
    """
    new = {"text": F.col("part")} | ({"n_chars": F.length("part").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return mixed_parts(placed(docs)[0]).select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its words, its source's words and target, and how many words of it are in the mix, which is written."""
    rows, goals = placed(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    mix = stored(mixed_parts(rows).select("row.doc_id", F.col("part").alias("text"), "row.source", "line", "start"), "mix")
    taken = mix.groupBy("line", "start").agg(F.sum(word_count("text")).alias("taken"))
    rows = stored(rows.select("doc_id", "size", "line", "start"), "places")
    known = goals.select("line", "source_size", "target")
    empty = rows.where("size = 0").withColumn("taken", F.lit(0).cast("bigint"))
    full = rows.where("size > 0").join(taken, ["line", "start"], "left").select(rows.columns + [F.coalesce("taken", F.lit(0)).alias("taken")])
    return full.unionByName(empty).join(known, "line").select("doc_id", "size", "source_size", "target", "taken")
