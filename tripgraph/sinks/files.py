"""Interchange formats: CSV with a header, JSON lines, and files of JSON arrays.

Every writer overwrites its target folder, so writing twice leaves one copy.
Readers take an explicit schema (no inference) and round-trip values exactly:
nulls stay null, doubles are written in their shortest exact decimal form, and
text keeps commas, quotes, line breaks and surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
}

# While reading, a null is what stands unquoted between two commas; were it the empty text, quoted empty texts would be null too.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; text holding a comma or quote is quoted; null is an empty field."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Files that all have the columns of ``schema``, in its order. Without ``multi_line``, no value may hold a line break, and large files are split."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def read_sorted_csv(spark: SparkSession, path: str, schema: T.StructType, *order: str) -> DataFrame:
    """Rows that were sorted by ``order`` over all part files, in that order again. No value may hold a line break.

    A part's number tells where its rows belong, so the files are not sampled first to find ranges for a global sort.
    """
    rows = read_csv(spark, path, schema, multi_line=False)
    parts = 1 + max(int(file.rsplit("/", 1)[-1].split("-")[1]) for file in rows.inputFiles())
    number = F.substring(F.substring_index("_metadata.file_name", "-", 2), len("part-") + 1, 10).cast("int")
    return rows.select("*", number.alias("_part")).repartitionById(parts, "_part").sortWithinPartitions(*order).drop("_part")


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are written as null, not left out."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampFormat", TIME_FORMAT).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIME_FORMAT).json(path)


def _json_text(df: DataFrame, pretty: bool) -> F.Column:
    options = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)


def write_json_arrays(df: DataFrame, path: str, max_records: int, pretty: bool = False) -> None:
    """Files that each hold one JSON array of at most ``max_records`` objects.

    Records are serialized on the JVM. Each task cuts its own records into
    consecutive chunks (no shuffle, no global numbering) and frames them: the
    first element of a chunk opens the array and the last closes it. One
    folder per chunk holds exactly one file.
    """
    if max_records < 1:
        raise ValueError("max_records must be positive")
    texts = df.select(_json_text(df, pretty).alias("json"))

    def frame(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seen = 0
        carry = None
        for batch in batches:
            n = len(batch)
            if n == 0:
                continue
            pos = np.arange(seen, seen + n)
            seen += n
            first = pos % max_records == 0
            last = pos % max_records == max_records - 1
            body = batch["json"].to_numpy(dtype=object)
            prefix = np.where(first, "[", "").astype(object)
            suffix = np.where(last, "]", ",").astype(object)
            out = pd.DataFrame({
                "chunk": [f"{part:05d}-{k:09d}" for k in pos // max_records],
                "line_no": pos,
                "line": prefix + body + suffix,
            })
            if carry is not None:
                yield carry
            carry, rest = out.iloc[-1:].copy(), out.iloc[:-1]
            if len(rest):
                yield rest
        if carry is not None:
            line = carry["line"].iloc[0]
            if line.endswith(","):
                carry.loc[carry.index[0], "line"] = line[:-1] + "]"
            yield carry

    framed = texts.mapInPandas(frame, "chunk string, line_no long, line string")
    (framed.sortWithinPartitions("chunk", "line_no").select("chunk", "line")
     .write.mode("overwrite").partitionBy("chunk").text(path))


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of files that each hold one JSON array (one file is one split)."""
    return (spark.read.schema(schema).option("multiLine", "true").option("timestampFormat", TIME_FORMAT)
            .json(path).select(*schema.fieldNames()))


def join_pieces(spark: SparkSession, pieces: str, path: str) -> None:
    """One file below ``path`` for each folder of ``pieces``, from its folders ``piece=0, 1, ...`` in order.

    The bytes are copied through a small buffer. ``pieces`` is a folder of the caller's own; what has been copied is deleted.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (hadoop.fs.Path(folder).getFileSystem(conf) for folder in (pieces, path))

    def found(pattern: str) -> list:
        return [status.getPath() for status in source.globStatus(hadoop.fs.Path(pattern)) or []]

    for folder in found(f"{pieces}/*=*"):
        out = target.create(hadoop.fs.Path(f"{path}/{folder.getName()}/part-00000.txt"))
        for piece in sorted(found(f"{folder.toString()}/piece=*"), key=lambda p: int(p.getName().removeprefix("piece="))):
            for part in sorted(p.toString() for p in found(f"{piece.toString()}/part-*")):
                read = source.open(hadoop.fs.Path(part))
                hadoop.io.IOUtils.copyBytes(read, out, conf, False)
                read.close()
            source.delete(piece, True)
        out.close()
