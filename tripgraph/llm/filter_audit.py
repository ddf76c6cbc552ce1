"""How document filters interact: what each removes, in every order they could run in.

A filter's removals depend on what ran before it. Documents that fail the same
filters are alike here, so a part of the corpus is summed up by its number of
documents for each set of failed filters, a *mask*. Two small matrices then say
where every mask ends: the mask matrix has 0 where a document fails a filter and
infinity elsewhere; the position matrix (each order's inverse permutation) has the
step at which an order runs a filter. Their min-plus product is the step that
removes the mask, and the documents' counts are scattered to those steps.

Neither matrix grows with the corpus, and documents are read once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tripgraph.sources.tables import read_table

#: A: too few words, B: too few different words, C: too many capitals, D: symbols, E: a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
SYMBOLS = b"#$%&*|"
UPPER = bytes(range(65, 91))
COPY = 1 << FILTERS.index("E")

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
STEPS = ArrayType(StructType([StructField("filter_order", StringType()), StructField("step", IntegerType()),
                              *(StructField(name, LongType()) for name in COUNTS)]))


def text_failures(text: str | None) -> int:
    """The filters that look at one text only, as bits in the order of FILTERS."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * (len(raw) - len(raw.translate(None, UPPER))) > MAX_UPPER_PERCENT * len(text),
              len(raw.translate(None, SYMBOLS)) < len(raw))
    return sum(bit << k for k, bit in enumerate(failed))


@F.arrow_udf(IntegerType())
def failures(texts: pa.Array) -> pa.Array:
    return pa.array([text_failures(text.as_py()) for text in texts], pa.int32())


@lru_cache(maxsize=4)
def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """(orders, steps): every order of the filters, and the 0-based step at which order o removes mask m, in ``steps[m, o]``.

    The step of a mask that fails nothing is ``filters``.
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1).T
    masks = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    costs = np.where(masks == 1, 0, filters)
    return orders, np.minimum((costs[:, :, None] + positions[None]).min(1), filters)


def interactions(masks: np.ndarray, docs: np.ndarray, good: np.ndarray, toxic: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """COUNTS as (order, step) matrices, from how many documents have each mask."""
    orders, steps = removal_steps(filters)
    every = np.arange(len(orders))

    def scattered(weights: np.ndarray) -> np.ndarray:
        out = np.zeros((len(orders), filters + 1), np.int64)
        np.add.at(out, (every[None], steps[masks]), weights[:, None])
        return out[:, :filters]

    removed = scattered(docs)
    failing = np.array([docs[masks >> f & 1 == 1].sum() for f in range(filters)])
    alone = np.array([docs[masks == 1 << f].sum() for f in range(filters)])
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed)
    return {"kept": docs.sum() - removed.cumsum(1), "removed": removed, "redundant": failing[orders] - removed,
            "unique_fails": alone[orders], "good_lost": scattered(good), "toxic_lost": scattered(toxic), "shapley": shapley[orders]}


def removal_audit(counted: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with the COUNTS of the step's filter.

    ``counted`` holds (part, mask, docs, good, toxic), one row for each mask that a
    part has; bit k of a mask belongs to the filter named by the k-th letter.
    """
    labels = ["".join(names[f] for f in order) for order in removal_steps(len(names))[0]]

    @F.arrow_udf(STEPS)
    def audited(parts: pa.Array) -> pa.Array:
        out = []
        for part in parts:
            found = part.values
            table = interactions(*(found.field(k).to_numpy(zero_copy_only=False) for k in range(4)), len(names))
            columns = [table[name].ravel().tolist() for name in COUNTS]
            keys = [(label, step) for label in labels for step in range(1, len(names) + 1)]
            out.append([dict(zip(("filter_order", "step", *COUNTS), (*key, *row), strict=True)) for key, row in zip(keys, zip(*columns), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("filter_order", pa.string()), ("step", pa.int32()), *((name, pa.int64()) for name in COUNTS)])))

    masks = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("masks"))
    return masks.select("part", F.explode(audited("masks")).alias("s")).select("part", "s.*")


def counted_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): how many documents of each source fail exactly the filters of a mask.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and toxic.
    A null text counts as empty, a null source as the part ``''``. A document is a
    copy if a smaller doc_id has the same text; one without doc_id neither is a
    copy nor makes others copies. Documents without a label count as neither good
    nor toxic.

    Copies of a text fail the same other filters, so they are counted by text and
    source before they meet: a text that a third of all documents share moves as
    a few rows.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).cast("int").alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))))
    facts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failures("text").alias("mask"),
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = (facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("copies")))
    texts = (rows.groupBy(*kind, F.col("doc_id").isNull().alias("unnamed"))
             .agg(F.sum("copies").alias("docs"), F.min("doc_id").alias("first"), F.min_by("copies", "doc_id").alias("firsts")))
    earliest = F.min("first").over(Window.partitionBy("digest", "unnamed"))
    split = (texts.withColumn("own", F.when(F.col("unnamed"), F.col("docs")).when(F.col("first") == earliest, F.col("firsts")).otherwise(0))
             .select("part", "good", "toxic", F.explode(F.array(
                 F.struct(F.col("mask"), F.col("own").alias("docs")),
                 F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("docs") - F.col("own")).alias("docs")))).alias("s")))
    return (split.select("part", "s.mask", "s.docs", "good", "toxic").groupBy("part", "mask")
            .agg(F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"), F.sum(F.col("docs") * F.col("toxic")).alias("toxic")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters' interactions over the stored documents, for each source."""
    counted = counted_masks(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return removal_audit(counted)
