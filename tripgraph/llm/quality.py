"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). Nobody knows beforehand how far each rule can be trusted, so
expectation-maximisation estimates every rule's accuracy from how the rules
agree over all documents. A document's verdict is its posterior probability of
being good, rather than "passes every rule".

Documents with the same votes are alike to the model, so the corpus is first
counted by vote pattern (at most 3 ** 9 rows, whatever its size) and the
estimation runs on those counts. The posterior is a logistic function of the
votes, so it is applied to the documents as a plain column expression.

Two hard limits stand before the verdict: a text of fewer than 50 words, or one
with over half of its words in repeated three-word windows, is rejected.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripgraph.llm.words import window_hashes, word_hashes
from tripgraph.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
UPPER = bytes(range(65, 91))
SYMBOLS = b"#*$%&|<>"
MARKS = string.punctuation.encode()
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*FIGURES, "n_lines", "n_ended_lines", "n_upper", "n_shouts", "n_marks", "n_bare_marks")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The figures named in COUNTS, of the whole text; all 0 for null."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    unmarked = raw.translate(None, MARKS)
    n = len(words)
    lines = [stripped for line in raw.split(b"\n") if (stripped := line.strip())]
    distinct = len({line for line in raw.split(b"\n") if line.strip()})
    repeated = 0
    if n > 3:
        windows = window_hashes(word_hashes(words), 3)
        _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = times[where] > 1
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[k:k + len(again)] |= again
        repeated = int(covered.sum())
    return (n, len(text or "") - (len(raw) - sum(map(len, words))), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - distinct, repeated, len(lines), sum(line[-1] in b".!?:\"'" for line in lines),
            len(raw) - len(raw.translate(None, UPPER)), raw.count(b"!!"),
            len(raw) - len(unmarked), n - len(unmarked.split()))


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes, as columns over COUNTS."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    length = F.col("word_chars") / words
    symbols, upper, shouts = F.col("n_symbols") / words, F.col("n_upper") / chars, F.col("n_shouts") / words
    marks, bare = F.col("n_marks") / chars, F.col("n_bare_marks") / words
    again, twice, ended = F.col("n_repeat_words") / words, F.col("n_dup_lines") / lines, F.col("n_ended_lines") / lines
    return {
        "symbols": vote(symbols > 0.2, symbols < 0.05),
        "marks": vote(marks > 0.12, marks < 0.06),
        "bare_marks": vote(bare > 0.1, F.lit(False)),
        "capitals": vote(upper > 0.3, upper < 0.15),
        "shouting": vote(shouts > 0.1, F.lit(False)),
        "word_length": vote((length < 2.5) | (length > 12), length.between(3, 9)),
        "repeated_words": vote(again > 0.3, again < 0.1),
        "repeated_lines": vote(twice > 0.3, F.lit(False)),
        "line_ends": vote(ended < 0.1, ended > 0.6),
    }


def estimate(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the posterior's log-odds as (bias, weight of each rule's bad vote,
    weight of each rule's good vote). A rule is described by how often it casts
    either vote on good and on bad documents. A vote never counts against what
    it says, abstaining says nothing, and no single bad vote outweighs good
    votes of all others. The share of good documents is held
    within 0.5 and 0.98. It starts from "bad if any rule says so".
    """
    posterior = np.where((votes == -1).any(1), 0.1, 0.95)
    good, weights = 0.9, {-1: np.full(votes.shape[1], -1.0), 1: np.zeros(votes.shape[1])}
    for _ in range(steps if counts.sum() else 0):
        sure, doubtful = posterior * counts, (1 - posterior) * counts
        for value, (low, high) in {-1: (-4, 0), 1: (0, 3)}.items():
            cast = votes == value
            on_good = (sure @ cast + 0.5) / (sure.sum() + 1)
            on_bad = (doubtful @ cast + 0.5) / (doubtful.sum() + 1)
            weights[value] = np.clip(np.log(on_good / on_bad), low, high)
        good = float(np.clip(sure.sum() / counts.sum(), 0.5, 0.98))
        odds = np.log(good / (1 - good)) + (votes == -1) @ weights[-1] + (votes == 1) @ weights[1]
        posterior = 1 / (1 + np.exp(-odds))
    return float(np.log(good / (1 - good))), weights[-1], weights[1]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(text_counts, texts.to_pylist()), strict=True)) or [[] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def scored(docs: DataFrame) -> DataFrame:
    """(row, the COUNTS, p_good, base_failed, kept) for each row of ``docs``; ``row`` holds its columns.

    Reads ``docs`` twice: once to count the vote patterns, once to apply the
    model. No document is shuffled.
    """
    counted = docs.select(F.struct("*").alias("row"), counts_of(F.col("text")).alias("c")).select("row", "c.*")
    names = list(rules())
    patterns = (counted.select(*(rule.alias(name) for name, rule in rules().items()))
                .groupBy(*names).agg(F.count(F.lit(1)).alias("docs")).toPandas())
    bias, bad, good = estimate(patterns[names].to_numpy(int), patterns["docs"].to_numpy(float))
    odds = F.lit(bias)
    for rule, minus, plus in zip(rules().values(), bad.tolist(), good.tolist(), strict=True):
        odds += F.when(rule == -1, minus).when(rule == 1, plus).otherwise(0.0)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (counted.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text (column ``text``) is judged good, unchanged.

    A null, empty or very short text is rejected; equal texts are judged alike.
    """
    return scored(docs).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its figures, the hard limits, the posterior and the verdict."""
    return (scored(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("row.doc_id", *FIGURES, "base_failed", "kept", "p_good"))
