"""Archives, page texts, license notices, chat turns and neighbours on small rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tripgraph.llm import chat, licenses, neighbours, pages, warc
from tripgraph.session import work_dir


def test_archive_round_trip(spark):
    rows = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nWARC-Type: no", None), (4, "u", ""), (5, "u", "x" * 300_000), (None, "u", "z")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    files = []
    for _ in range(2):
        folder = f"file://{work_dir(spark, 'test_warc').removeprefix('file:').replace('//', '/')}"
        files.append(sorted(map(tuple, warc.write_archive(table, folder, shard_bytes=1000, file_bytes=500).collect())))
        got = {r.page_id: tuple(r)[1:] for r in warc.read_archive(spark, folder).collect()}
    assert files[0] == files[1] and len(files[0]) > 1
    latest = {"<p>é</p>": 2, "": 4, "x" * 300_000: 5, "z": None}
    for page, _, html in rows:
        body, last = (html or "").encode(), latest[html or ""]
        kind = ("response", None) if last == page else ("revisit", last)
        assert got[page] == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *kind)
    assert warc.read_archive(spark, folder).count() == len(rows)


def test_uneven_ids_give_even_shards(spark):
    pages = spark.range(5000).selectExpr("if(id = 0, -9e17, if(id = 1, null, id))::bigint as page_id", "repeat('x', 500) as payload")
    pages = pages.union(spark.createDataFrame([(9 * 10**17, "x")], "page_id bigint, payload string"))
    sizes = [r["count"] for r in warc.sharded(pages, 250_000).groupBy("shard").count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 600 and sum(sizes) == 5001
    assert warc.sharded(pages.limit(0), 1000).count() == 0


def test_many_files_are_read_by_many_tasks(spark):
    folder = work_dir(spark, "test_warc")
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "concat(repeat('x', 500), id) as html")
    files = warc.write_archive(pages, folder, shard_bytes=20_000).count()
    tasks = warc.read_archive(spark, folder).groupBy(F.spark_partition_id()).count().collect()
    assert files > 8 and len(tasks) > files // 2 and sum(r["count"] for r in tasks) == 400


def test_folders_of_unknown_kind_are_refused(spark):
    with pytest.raises(ValueError, match="archives cannot be kept in"):
        warc.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), "odd://somewhere/else")


def test_main_text_of_pages_without_marks(spark):
    known = spark.read.parquet(f"{scale_folder('sf0.01')}/pages.parquet").select("html")
    scores = pages.learned_scores(known)
    page = """<html><head><title>T</title></head><body><div class="top-menu"><a href=/>Home</a> <a href=/b>News of today</a></div>
      <div class=content><h1>A  title &amp; more</h1><p>First <b>bold</b>&nbsp;words of the text.<p>Second one, 3 &lt; 4.<aside>Read also this</aside>
      <div class="cookie-notice">We use cookies</div><p>Third part<br>goes on.</p></div><section id="comments"><p>I disagree with all of it.</p></section>
      <form><p>Your name</p></form><footer>Imprint</footer><script>if (a < b) "</p>"</script></body></html>"""
    assert pages.main_text(page, scores) == "A title & more\nFirst bold words of the text.\nSecond one, 3 < 4.\nThird part goes on."
    assert [pages.main_text(p, scores) for p in (None, "", "<nav>x</nav>", "<p", "just words")] == ["", "", "", "", "just words"]


def test_notices_with_changed_words():
    index = licenses.Index(licenses.TEMPLATES)
    text = "é intro. Licensed under the  Apache License, version 2.0. More text here; released under the MIT license!"
    found = index.notices(text)
    assert [(n, text[s:e]) for n, _, s, e in found] == [("Apache-2.0", "Licensed under the  Apache License, version 2.0"), ("MIT", "released under the MIT license")]
    changed = licenses.TEMPLATES["BSD"].replace("and use", "and the use").replace("following", "")
    assert [n for n, *_ in index.notices(f"x {changed} y")] == ["BSD"]
    assert index.notices(None) == index.notices("") == index.notices("a b") == index.notices("the license of the software") == []


def test_neighbouring_licenses_are_told_apart():
    index = licenses.Index(licenses.TEMPLATES)
    for name, text in licenses.TEMPLATES.items():
        assert [(n, c) for n, c, *_ in index.notices(f"Some words before it. {text}. And some after it.")] == [(name, 1.0)]


def test_turns_with_and_without_markers(spark):
    # made-up chat turns for the test
    talks = [("User: How are you?\nAssistant: Fine.\nVery fine.\nUser: Good?", ["+user", "+assistant", "assistant", "+user"]),
             ("Q: What is it?\n\nA stone of some size.\n\nQ: Really?", ["+user", "user", "+assistant", "assistant", "+user"]),
             ("System: Be kind.\nUser: Hello?\nAssistant: Hello there.", ["+system", "+user", "+assistant"])] * 20
    model = chat.learned(spark.createDataFrame(talks, "transcript string, states array<string>"))
    df = spark.createDataFrame([("Human: Is it so?\nAI: Yes, it is.\nSo it is.",), (None,), ("",), ("Q: Why?\n\nBecause of that stone.",)], "transcript string")
    rows = chat.with_turns(df, model).collect()
    assert [[(t.role, t.text) for t in r.turns] for r in rows] == [
        [("user", "Is it so?"), ("assistant", "Yes, it is.\nSo it is.")], [], [], [("user", "Why?"), ("assistant", "Because of that stone.")]]
    assert rows[0].chat.startswith("<|user|>\nIs it so?\n<|end|>\n<|assistant|>\n") and rows[1].chat == ""
    unknown = spark.createDataFrame([(text, [None] * len(states)) for text, states in talks] + talks, "transcript string, states array<string>")
    assert [r.turns for r in chat.with_turns(df, chat.learned(unknown)).collect()] == [r.turns for r in rows]
    empty = spark.createDataFrame([], "transcript string, states array<string>")
    assert chat.with_turns(df, chat.learned(empty)).count() == 4


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = {k: v.tolist() for k, v in enumerate((rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.5).astype(np.float32))}
    rows |= {k: rows[40] for k in range(3000, 3100)}  # many copies of one vector
    bad = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0] * 3)]
    df = spark.createDataFrame([*rows.items(), *bad], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20).toPandas()
    matrix, hits = np.array(list(rows.values())), 0
    assert set(got.query_id) == {k for k in rows if k % 20 == 0}
    for query, found in got.groupby("query_id"):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores.round(9)))[:20]
        hits += len(set(best) & set(found.vec_id))
        assert list(found.sort_values("rank")["rank"]) == list(range(1, 21))
        assert np.allclose(found.score, scores[found.vec_id])
        assert (found.score == (matrix[found.vec_id] * matrix[query]).sum(1)).all()  # to the last digit
    assert hits / (20 * got.query_id.nunique()) >= 0.9
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_neighbours_across_many_cells_and_an_overfull_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 30)
    monkeypatch.setattr(neighbours, "MOST_IN_CELL", 40)
    rng = np.random.default_rng(5)
    spread, dense = rng.normal(size=(2000, 48)), rng.normal(size=48) * 3 + rng.normal(size=(2000, 48)) * 0.3
    rows = np.concatenate([spread, dense])
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20).toPandas().groupby("query_id").vec_id.agg(set)
    scores = rows.astype(np.float64) @ rows.T.astype(np.float64)
    np.fill_diagonal(scores, -np.inf)
    shares = np.array([len(got[q] & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q in range(0, 4000, 20)])
    assert shares[:100].mean() >= 0.95 and shares[100:].mean() >= 0.95, (shares[:100].mean(), shares[100:].mean())
