"""One JSON array read by many tasks: against a plain JSON parser, with splits cut anywhere, and faulty files."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import types as T

from tripgraph.plans import files
from tripgraph.session import local_path, work_dir
from tripgraph.sources import json_archive
from tripgraph.sources.json_archive import load_archive

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("t", T.StringType())])


def write(spark, text):
    out = work_dir(spark, "test_archive")
    os.makedirs(local_path(out))
    with open(f"{local_path(out)}/archive.json", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return out


def load(spark, text):
    out = write(spark, text)
    return [(r.position, r.n, r.t) for r in load_archive(spark, f"{out}/archive.json", SCHEMA, f"{out}/records").orderBy("position").collect()]


@pytest.fixture()
def tiny_splits(spark):
    """Files are cut every 97 bytes, so most records and texts cross a border."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], "97")
    spark.conf.set(names[1], "0")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


@pytest.mark.parametrize("indent", [None, 2])
def test_records_are_those_of_a_json_parser(spark, tiny_splits, indent):
    rng = random.Random(5)
    signs = ['"', "\\", "{", "}", "[", "]", ",", "\n", "é", "a", '\\"', "}, {", " "]
    records = [{"n": k, "t": "".join(rng.choices(signs, k=rng.choice((0, 3, 30, 400)))), "other": [{"t": "}"}, {}, [k]]} for k in range(60)]
    text = json.dumps(records, indent=indent, ensure_ascii=False)
    assert load(spark, text) == [(k, r["n"], r["t"]) for k, r in enumerate(records)]


def test_small_arrays_and_kinds(spark):
    assert load(spark, " [ ] \n") == load(spark, "[]") == []
    assert load(spark, '[{"n": "1", "t": null}\n,\n{}]') == [(0, None, None), (1, None, None)]


@pytest.mark.parametrize("text", ["", "{}", "[", '[{"n": 1}', '[{"n": 1}]}', '[{"n": 1}]]', '[{"n": 1}] 2', '[{"n": 1},]', '[{"n": 1} {"n": 2}]', '[1, {"n": 1}]', '[{"n": 1}, 2]',
                                  '[{"n": }]', '{"n": 1}', '[{"n": 1}][{"n": 2}]', '[{"t": "x}]', '[[{"n": 1}]]', "[1]"])
def test_other_texts_are_refused(spark, text):
    with pytest.raises(ValueError, match="not a JSON array"):
        load(spark, text)


def test_chunks_are_whole_arrays_in_order(spark, tiny_splits):
    records = [{"src_file": "f", "src_line": k, "vendor": "v}"} for k in range(10)]
    out = write(spark, json.dumps(records))
    got = files.split_record_archive(spark, f"{out}/archive.json", 4, f"{out}/split").orderBy("position").collect()
    assert [(r.chunk, r.position, r.src_line, r.vendor, r.fare) for r in got] == [(k // 4, k, k, "v}", None) for k in range(10)]
    for chunk in range(3):
        folder = f"{local_path(out)}/split/chunks/chunk={chunk}"
        [name] = [n for n in os.listdir(folder) if n.startswith("part")]
        with open(f"{folder}/{name}") as file:
            assert [r["src_line"] for r in json.load(file)] == list(range(10))[4 * chunk:4 * chunk + 4]


def test_a_chunk_is_joined_from_pieces_in_order(spark, monkeypatch):
    monkeypatch.setattr(files, "PIECE_SIZE", 3)
    out = write(spark, json.dumps([{"src_file": "f", "src_line": k, "vendor": "v\n"} for k in range(100)]))
    for size in (70, 50):  # the second time replaces the first one's files
        files.split_record_archive(spark, f"{out}/archive.json", size, f"{out}/split")
        for chunk in range(2):
            [name] = [n for n in os.listdir(f"{local_path(out)}/split/chunks/chunk={chunk}") if n.startswith("part")]
            with open(f"{local_path(out)}/split/chunks/chunk={chunk}/{name}") as file:
                assert [r["src_line"] for r in json.load(file)] == list(range(100))[size * chunk:size * (chunk + 1)]


def test_the_file_is_read_twice_whatever_crosses_its_splits(spark, tiny_splits, monkeypatch):
    read, read_pieces = spark.sparkContext.accumulator(0), json_archive.read_pieces

    def counting(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(json_archive, "read_pieces", lambda *at: (pieces := read_pieces(*at)).mapInArrow(counting, pieces.schema))
    assert load(spark, json.dumps([{"n": k, "t": "x" * k} for k in range(200)])) == [(k, k, "x" * k) for k in range(200)]
    assert read.value == 2 * 201  # once to find where each split starts, once to cut the records
