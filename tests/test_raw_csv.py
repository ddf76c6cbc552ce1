"""Reading raw positional CSV files gives back the stored records, with exact line numbers."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tripgraph.operators.records import LAYOUTS
from tripgraph.session import local_path, work_dir
from tripgraph.sources.raw_csv import read_raw_trip_csv
from tripgraph.sources.tables import read_table


def _write_files(records, layout, root):
    """Write the stored records back out as the CSV files they came from."""
    by_file = {}
    for r in records:
        by_file.setdefault(r.src_file, {})[r.src_line] = r
    for name, lines in by_file.items():
        path = os.path.join(root, name.replace("/", "__"))
        with open(path, "w", newline="") as out:
            for number in range(1, max(lines) + 1):
                row = lines.get(number)
                values = [] if row is None else [row[c] for c in layout]
                if not any(v not in (None, "") for v in values):
                    out.write("\n")
                    continue
                buf = io.StringIO()
                csv.writer(buf, lineterminator="\n").writerow(["" if v is None else v for v in values])
                out.write(buf.getvalue())
    return by_file


@pytest.mark.parametrize("fleet", ["green", "yellow"])
def test_raw_files_read_back_as_records(spark, fleet):
    folder = scale_folder("sf0.01")
    layout = LAYOUTS[fleet]
    records = read_table(spark, folder, f"{fleet}_records").dropDuplicates(["src_file", "src_line"]).collect()
    assert not any("\n" in (r[c] or "") for r in records for c in layout)
    root = local_path(work_dir(spark, f"test_raw_{fleet}"))
    os.makedirs(root)
    by_file = _write_files(records, layout, root)
    # small splits, so files are read by several tasks and numbered across them
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_raw_trip_csv(spark, root, fleet).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    def norm(v):
        return None if v in (None, "") else v

    got_map = {(os.path.basename(r.src_file), r.src_line): tuple(norm(r[c]) for c in layout) for r in got}
    expected = {(name.replace("/", "__"), line): tuple(norm(row[c]) for c in layout)
                for name, lines in by_file.items() for line, row in lines.items()}
    missing_lines = {k for k in got_map if k not in expected and any(v is not None for v in got_map[k])}
    assert not missing_lines
    assert {k: v for k, v in got_map.items() if k in expected} == expected


def test_raw_files_normalize_like_the_stored_records(spark):
    from tripgraph.plans import files
    folder = scale_folder("sf0.001")
    layout = LAYOUTS["green"]
    records = read_table(spark, folder, "green_records").dropDuplicates(["src_file", "src_line"]).collect()
    root = local_path(work_dir(spark, "test_raw_normalize"))
    os.makedirs(root)
    _write_files(records, layout, root)
    from_files = files.normalize_trip_csv_files(spark, root, "green")
    from_table = files.normalize_fleet_records(spark, folder, "green")
    cols = [c for c in from_table.columns if c != "src_file"]
    assert from_files.select(*cols).exceptAll(from_table.select(*cols)).count() == 0
    assert from_table.select(*cols).exceptAll(from_files.select(*cols)).count() == 0
