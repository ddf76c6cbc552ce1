"""The corpus pipeline: from raw documents to token ids of a mixed, clean training set.

Good documents are kept, one of each group of near duplicates stays, personal
data is masked, sources are mixed to their target weights, and the mix is
encoded. Every stage works on the table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgraph.llm import mixing, neardup, personal, pieces, quality
from tripgraph.llm.words import stored
from tripgraph.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return neardup.distinct_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind in brackets."""
    return personal.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes blocks of each source until it meets its target; a row is a document's part of a taken block."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the piece ids of each text."""
    return pieces.encoded_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the stored documents, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
