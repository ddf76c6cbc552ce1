"""Folders of CSV files whose headers differ: every value belongs to the column that its own file's header names.

A CSV scan takes one list of columns for all of its files. The headers are
therefore read first, only the first line of each file, and files with equal headers
form one scan; there are as many scans as different headers, and each file is
read by one of them. Columns that a query does not use are not parsed.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripgraph.sinks.files import CSV_READ_OPTIONS

HEADER_READERS = 32


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in any store that Spark reads, compressed or not; empty for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return (jvm.java.io.BufferedReader(text).readLine() or "").removeprefix("﻿")
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` under the column names of their headers. Files without any are left out.

    Column names must not hold line breaks. A header that names a column twice is refused.
    """
    files = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        lines = readers.map(lambda file: first_line(spark, file), files)
    out: dict[tuple[str, ...], list[str]] = {}
    for file, line in zip(files, lines, strict=True):
        header = tuple(next(csv.reader([line]), ()))
        if len(set(header)) < len(header):
            raise ValueError(f"{file} names a column twice: {', '.join(header)}")
        if header:
            out.setdefault(header, []).append(file)
    return out


def read_csv_by_header(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """All records at ``path`` as text, with every column that any header names; null where a file lacks it.

    Columns come in the order in which the headers, sorted by file name, first name
    them. With ``multi_line``, values may hold line breaks, and a file is read by one
    task; else large files are split. An unquoted empty field is null, a quoted one is
    empty text.
    """
    found = files_by_header(spark, path)
    columns = list(dict.fromkeys(name for header in found for name in header))
    rows = spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in columns]))
    for k, (header, files) in enumerate(found.items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        part = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(files)
        rows = part if k == 0 else rows.unionByName(part, allowMissingColumns=True)
    return rows.select(*(f"`{name}`" for name in columns))
