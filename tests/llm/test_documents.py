"""Quality, near duplicates, personal data and mixing: brute force on stored tables, odd rows, empty tables."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import scale_folder
from tests.llm.conftest import prose
from tripgraph.llm import mixing, personal, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, scale):
    return spark.read.parquet(f"{scale_folder(scale)}/documents.parquet")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {k: shingles(t) for k, t in texts.items()}
    holders, root = defaultdict(set), {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k in sorted(sets):
        for other, common in Counter(o for s in sets[k] for o in holders[s]).items():
            if 100 * common >= 75 * (len(sets[k]) + len(sets[other]) - common):
                a, b = sorted((find(k), find(other)))
                root[b] = a
        for s in sets[k]:
            holders[s].add(k)
    return {k: find(k) for k in sets}


def test_figures_match_brute_force(spark):
    texts = {r.doc_id: r.text or "" for r in documents(spark, "odd").collect()}
    for r in quality.document_quality(spark, scale_folder("odd")).collect():
        words, lines = WORD.findall(texts[r.doc_id]), [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in texts[r.doc_id]), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_verdicts_agree_with_labels(spark):
    labels = spark.read.parquet(f"{scale_folder('sf0.1')}/labels.parquet")
    rows = quality.document_quality(spark, scale_folder("sf0.1")).join(labels, "doc_id").where("not base_failed")
    share = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.05


def test_clean_corpus_loses_nothing():
    votes = np.array([[1, 1, 0, 1, 1], [1, 0, 0, 1, 1], [1, 1, 0, 1, -1]])
    bias, bad, good = quality.estimate(votes, np.array([900.0, 90.0, 10.0]))
    assert ((votes == -1) @ bad + (votes == 1) @ good + bias > 0).all()


def luhn(number):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(number))) % 10 == 0


def base_spans(text):
    def size(v):
        return len(re.sub("[^0-9]", "", v))

    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= size(v) <= 19 and luhn(re.sub("[^0-9]", "", v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= size(v) <= 15))
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m.group())]
    return ",".join(s for *_, s in sorted(found))


def test_base_spans_match_brute_force(spark):
    rng = random.Random(2)  # made-up scraps of addresses and numbers for the test
    parts = ["a", "b.c", "@", ".", "-", "+", "1", "25", "300", "4111 1111 1111 1111", "555-0100", " ", "  ", "(", ")", "é", "x@y.de", "10.0.0.1", "\n", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)] + ["1 2 " * 20_000, "9" * 50_000, "a" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", personal.listed(personal.base_spans(F.col("text"))).alias("s"))
    for r in rows.collect():
        assert r.s == base_spans(texts[r.k]), texts[r.k][:200]
    for r in personal.personal_data(spark, scale_folder("odd")).limit(3).collect():
        assert len(r.base_sha256) == len(hashlib.sha256().hexdigest())


def test_contexts_reveal_numbers_without_a_telling_form(spark):
    # made-up phone numbers for the test: "dial" stands before phones only, "order" before anything
    rows = [(k, f"{prose(k, 9)} dial +1 555 01{k:02d} 77{k:02d} and order 99000{k:03d}") for k in range(20)]
    rows += [(100, "please dial 5550142 today"), (101, "order 5550199"), (102, "number 5550142 again")]
    found = personal.with_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).select("row.doc_id", personal.listed(F.col("spans")).alias("s"))
    got = {r.doc_id: r.s for r in found.collect()}
    assert (got[100], got[101], got[102]) == ("phone:12:19", "", "phone:7:14")


def test_contexts_reveal_a_third_of_the_numbers(spark):
    # made-up phone and order numbers for the test: "phone" stands before phones only, "number" before anything
    rows = [(k, f"{prose(k, 9)} phone +1 555 01{k:02d} 77{k:02d} and number +1 555 03{k:02d} 77{k:02d}") for k in range(60)]
    rows += [(100 + k, f"my phone 555-01{k:02d}, order number 88{k:02d}1234 or number 4111 1111 1111 1111") for k in range(30)]
    rows += [(200 + k, f"number 99{k:02d}1234") for k in range(60)]
    found = personal.with_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).select("row.doc_id", personal.listed(F.col("spans")).alias("s"))
    got = {r.doc_id: r.s for r in found.collect()}
    assert all(got[100 + k] == "phone:9:17,card:51:70" for k in range(30)), got[100]
    assert not any(got[200 + k] for k in range(60))


def test_very_many_matches_in_one_text(spark):
    # made-up addresses and numbers for the test
    part = "é a@b.example 10.0.0.1 +1 555 0100 200; call 5550142 x" + "\n"
    docs = spark.createDataFrame([(1, part * 20_000), (2, part), (2, part)], "doc_id bigint, text string")
    started = time.monotonic()
    texts = [r.text for r in personal.masked_documents(docs).orderBy("doc_id").collect()]
    assert time.monotonic() - started < 90
    assert texts[1] == texts[2] == "é [email] [ip] [phone]; call 5550142 x" + "\n" and texts[0] == texts[1] * 20_000


def test_overlapping_spans_are_masked_once(spark, monkeypatch):
    monkeypatch.setattr(personal, "STRETCH", 2)
    spans = [(0, 1, 3, "ip"), (1, 0, 8, "email"), (2, 2, 4, "card"), (5, 2, 7, "card"), (8, 3, 9, "phone"), (10, 3, 12, "phone")]
    df = spark.createDataFrame([("abcdefghijklmn", spans)], "text string, spans array<struct<start:int,rank:int,end:int,kind:string>>")
    assert df.select(personal.masked(F.col("text"), F.col("spans"))).first()[0] == "[ip][phone]j[phone]mn"


def test_mix_meets_targets(spark):
    docs = documents(spark, "sf0.01")
    rows = mixing.source_mix(spark, scale_folder("sf0.01")).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 2 * rows["size"]).all()
    per = rows.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(per.taken - per.target) <= 0.02 * per.target + mixing.BLOCK).all()
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(per.index))}
    target, free, rest = {}, set(per.index), 1.5 * per["size"].sum()
    while over := {s for s in free if rest * weight[s] / sum(weight[o] for o in free) > 2 * per["size"][s]}:
        target |= {s: 2.0 * per["size"][s] for s in over}
        rest -= sum(target[s] for s in over)
        free -= over
    target |= {s: rest * weight[s] / sum(weight[o] for o in free) for s in free}
    assert all(target[s] == pytest.approx(per.target[s]) for s in per.index)
    parts = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert {r.doc_id: r.n for r in parts} == {r.doc_id: r.taken for r in rows.itertuples() if r.taken}


def test_mix_is_shuffled_within_its_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 200)
    sources = [r.source for r in mixing.mixed_documents(documents(spark, "sf0.01")).select("source").collect()]
    changes = sum(a != b for a, b in zip(sources, sources[1:]))
    assert changes > len(sources) / 5, (changes, len(sources))


def test_mix_moves_each_text_once(spark):
    plan = mixing.mixed_documents(documents(spark, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Union")[0]  # below, only the bucket sums are joined
    assert above.count("Exchange") == 1 and "Join" not in above and "Exchange" not in plan.split("Union")[1].split("Scan")[0], plan


def test_mix_is_cut_and_dealt_by_one_python_process_a_task(spark):
    plan = mixing.mixed_documents(documents(spark, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Exchange")[0].count("ArrowEvalPython") == 1, plan


def test_each_source_and_round_has_its_own_permutation():
    for size in (1, 2, 5, 64, 1000):
        orders = [mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key)).tolist() for key in range(4)]
        assert all(sorted(order) == list(range(size)) for order in orders)
        assert size < 64 or len(set(map(tuple, orders))) == 4


def test_taken_words_are_those_of_the_written_mix(spark, monkeypatch):
    written, store = {}, mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, name: written.setdefault(name, store(df, name)))
    rows = mixing.source_mix(spark, scale_folder("sf0.01")).collect()
    words = Counter()
    for r in written["mix"].collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_stages_take_odd_rows_and_empty_tables(spark, odd_documents):
    docs = odd_documents
    for docs in (odd_documents, odd_documents.limit(0)):
        for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, "")
            assert out.columns[:len(docs.columns)] == docs.columns, name
            rows = out.collect()
            assert bool(rows) == (docs is odd_documents), name
            if k == 1 and rows:
                ids = [r.doc_id for r in rows]
                assert 54 not in ids and 1 in ids and {50, 51, 52, None} <= set(ids)
            if k == 2 and rows:
                changed = next(r for r in rows if r.doc_id == 55)
                assert "Mail [email] now" in changed.text and changed.n_chars == len(changed.text)
