"""A record archive kept as one JSON array in one file, read by many tasks.

The file is read in ordinary splits, each cut into pieces at every ``}``. A piece
cannot know by itself whether it starts inside a text, nor how deep in the array;
but what it does to either is known for both cases. Each split thus reports
what it makes of a start inside and outside of a text: how it ends, how many levels
it adds, and how often an object closes at which level. These few numbers per split,
put together in file order, tell every split its true start and the position of its first
record. A second scan then cuts out the records and stores them. Only those that cross a
split's border are stored in parts first, and put together from there.

Line breaks, white space, and brackets, quotes and backslashes inside of texts
make no difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions.messages import typed_field

ESCAPED = re.compile(r"\\.", re.DOTALL)
REPORT = pa.schema([("block", pa.int64()), ("start", pa.int32()), ("in_text", pa.int32()), ("depth", pa.int64()),
                    ("closed", pa.map_(pa.int64(), pa.int64())), ("length", pa.int64()), ("size", pa.int64())])
PARTS = "position bigint, block bigint, whole boolean, text string"


class Start(NamedTuple):
    """Where a split begins: inside of a text or not, how deep, and in which record."""
    in_text: int
    depth: int
    position: int


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(block, size, value): the file's text between ``}`` signs, in order within each split, and its size in bytes."""
    return spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("size"), "value")


def effect(piece: str, in_text: int) -> tuple[int, int]:
    """(inside of a text at the end, levels opened less levels closed) of a piece, without its ``}``."""
    parts = (ESCAPED.sub("", piece) if "\\" in piece else piece).split('"')
    outside = "".join(parts[in_text::2])
    return (in_text + len(parts) - 1) % 2, outside.count("{") + outside.count("[") - outside.count("]")


def split_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split and start: its end, its levels, and how many objects close at each level relative to the start."""
    found: dict[int, list[tuple[int, int, Counter]]] = {}
    length, size = Counter(), 0
    for batch in batches:
        size = batch.column("size")[0].as_py() if batch.num_rows else size
        for block, piece in zip(batch.column("block").to_pylist(), batch.column("value").to_pylist(), strict=True):
            state = found.setdefault(block, [(0, 0, Counter()), (1, 0, Counter())])
            length[block] += len(piece.encode()) + 1
            for start, (in_text, depth, closed) in enumerate(state):
                in_text, levels = effect(piece, in_text)
                depth += levels
                if not in_text:
                    depth -= 1
                    closed[depth] += 1
                state[start] = in_text, depth, closed
    rows = [{"block": block, "start": start, "in_text": in_text, "depth": depth, "closed": list(closed.items()), "length": length[block], "size": size}
            for block, state in found.items() for start, (in_text, depth, closed) in enumerate(state)]
    yield pa.RecordBatch.from_pylist(rows, REPORT)


def split_starts(pieces: DataFrame) -> dict[int, Start]:
    """The true start of each split. One small row per split and case comes to the driver, as a file's list of splits does."""
    reports = {(r.block, r.start): r for r in pieces.mapInArrow(split_reports, "block bigint, start int, in_text int, depth bigint, closed map<bigint,bigint>, length bigint, size bigint").collect()}
    starts, now = {}, Start(0, 0, 0)
    for block in sorted({block for block, _ in reports}):
        starts[block] = now
        report = reports[block, now.in_text]
        now = Start(report.in_text, now.depth + report.depth, now.position + report.closed.get(1 - now.depth, 0))
    # the last piece ends with the file; had it ended with a "}", the text would be one byte longer than its pieces
    if sum(report.length for (_, start), report in reports.items() if not start) != max((report.size for report in reports.values()), default=0) + 1:
        raise ValueError("not a JSON array: the text does not end with its closing bracket")
    return starts


def part_batch(rows: list[tuple[int, int, bool, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.int64(), pa.int64(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["position", "block", "whole", "text"])


def record_texts(pieces: DataFrame) -> DataFrame:
    """(position, block, whole, text): each record from the end of the one before it, thus with its comma; last, what follows all records.

    A record that crosses a split's border comes in parts, one from each split, which are not ``whole``.
    """
    starts = split_starts(pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts: dict[int, tuple[Start, bool, list[str]]] = {}
        for batch in batches:
            out = []
            for block, piece in zip(batch.column("block").to_pylist(), batch.column("value").to_pylist(), strict=True):
                if block not in open_parts:
                    start = starts[block]
                    open_parts[block] = start, start.in_text == 0 and start.depth == (start.position > 0), []
                (in_text, depth, position), whole, parts = open_parts[block]
                in_text, levels = effect(piece, in_text)
                depth += levels - (not in_text)
                parts.append(piece)
                if not in_text and depth == 1:
                    out.append((position, block, whole, "}".join(parts) + "}"))
                    position, whole, parts = position + 1, True, []
                open_parts[block] = Start(in_text, depth, position), whole, parts
            yield part_batch(out)
        rest = [(state.position, block, False, "}".join(parts) + "}") for block, (state, _, parts) in open_parts.items() if parts]
        yield part_batch(rest)

    return pieces.mapInArrow(cut, PARTS)


def read_fields(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """``texts`` with the fields of ``schema`` instead of ``text``, whether it is the array's end, and its fault if it is no record. A null text gives nulls."""
    start = F.when(F.col("position") == 0, F.lit(r"^\s*\[\s*")).otherwise(F.lit(r"^\s*,\s*"))
    last = F.when(F.col("position") == 0, F.lit(r"^\s*\[\s*\]\s*\}$")).otherwise(F.lit(r"^\s*\]\s*\}$"))
    others = [name for name in texts.columns if name != "text"]
    json = texts.select(*others, F.regexp_replace("text", start, F.lit("")).alias("json"), F.regexp_like("text", last).alias("end"))
    parsed = json.withColumn("v", F.when(F.col("json").startswith("{"), F.try_parse_json("json")))
    fault = F.when(~F.col("end") & F.col("v").isNull(), F.left("json", F.lit(80)))
    return parsed.select(*others, *(typed_field(F.col("v"), field).alias(field.name) for field in schema), "end", fault.alias("fault"))


def load_archive(spark: SparkSession, path: str, schema: T.StructType, out: str, counted: Observation | None = None) -> DataFrame:
    """(position, fields of ``schema``) of each object in the array of the file at ``path``, stored as Parquet at ``out``.

    Positions count from 0 in file order. A field is taken if it has the declared
    kind, else it is null. A file that is not one valid JSON array of objects is
    refused with a ValueError that quotes the first fault. ``counted`` is told the number of ``records``.
    """
    def store(texts: DataFrame, mode: str, seen: Observation) -> dict:
        faulty = F.when(F.col("fault").isNotNull(), F.struct("position", "fault"))
        (read_fields(texts, schema).observe(seen, F.count_if("end").alias("ends"), F.max(F.when(F.col("end"), F.col("position"))).alias("records"), F.min(faulty).alias("fault"))
         .drop("fault").write.mode(mode).parquet(out))
        return seen.get

    # parts are stored beside the whole records, so that the archive is not cut a second time for them
    text, whole = F.col("text"), F.col("whole")
    cut = record_texts(read_pieces(spark, path)).select("position", "block", F.when(~whole, text).alias("part"), F.when(whole, text).alias("text"))
    stored = [store(cut, "overwrite", Observation())]
    table = spark.read.parquet(out)
    crossing = (table.where("part IS NOT NULL").groupBy("position").agg(F.sort_array(F.collect_list(F.struct("block", "part"))).alias("parts"))
                .select("position", F.lit(None).cast("bigint").alias("block"), F.lit(None).cast("string").alias("part"), F.array_join(F.col("parts.part"), "").alias("text")))
    stored.append(store(crossing, "append", counted or Observation()))
    fault = min((seen["fault"] for seen in stored if seen["fault"]), default=None)
    if fault or sum(seen["ends"] for seen in stored) != 1:
        raise ValueError(f"not a JSON array of objects: at record {fault.position}: {fault.fault}" if fault else "not a JSON array: it does not end")
    return spark.read.schema(table.schema).parquet(out).where("NOT end").drop("block", "part", "end")
