"""Filter interactions, centroid clustering and token counts against brute force, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import scale_folder
from tests.llm.conftest import prose
from tripgraph.llm import centroids, filter_audit, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ---- filter interactions -------------------------------------------------------------------

def failed_filters(text: str) -> set[str]:
    words = WORD.findall(text)
    checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {name for name, failed in checks.items() if failed}


def brute_audit(docs, labels):
    """Runs the filters one after another over each part, for all orders."""
    first, parts, shapley, out = {}, {}, {}, {}
    marks = {r.doc_id: r for r in labels}
    for d in docs:
        if d.doc_id is not None:
            first[d.text or ""] = min(d.doc_id, first.get(d.text or "", d.doc_id))
    for d in docs:
        copy = {"E"} if d.doc_id is not None and first[d.text or ""] < d.doc_id else set()
        mark = marks.get(d.doc_id)
        parts.setdefault(d.source or "", []).append((failed_filters(d.text or "") | copy, bool(mark and mark.quality == 1), bool(mark and mark.toxic == 1)))
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                out[part, "".join(order), step] = [len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows),
                                                   sum(r[1] for r in gone), sum(r[2] for r in gone)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in out.items()}


def as_audit(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[name] for name in filter_audit.COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_interactions_match_filters_run_in_every_order(spark, scale):
    docs, labels = (spark.read.parquet(f"{scale_folder(scale)}/{t}.parquet").collect() for t in ("documents", "labels"))
    assert as_audit(filter_audit.filter_interactions(spark, scale_folder(scale))) == brute_audit(docs, labels)


def test_interactions_of_odd_rows(spark, odd_documents):
    copies = spark.createDataFrame([(70 + k, prose(4, 80), f"s{k % 2}") for k in range(40)] + [(None, prose(4, 80), "s0"), (3, "A B", "s1")],
                                   "doc_id bigint, text string, source string")
    docs = odd_documents.select("doc_id", "text", "source").unionByName(copies)
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (3, 0, 1), (75, 1, 1), (999, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert as_audit(filter_audit.removal_audit(filter_audit.counted_masks(docs, labels))) == brute_audit(docs.collect(), labels.collect())
    assert filter_audit.removal_audit(filter_audit.counted_masks(docs.limit(0), labels)).count() == 0


def test_extra_columns_named_like_those_in_use_change_nothing(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    renamed = odd_documents.withColumnsRenamed({"row": "mask", "id": "part", "line": "digest", "block": "good"})
    plain = filter_audit.counted_masks(odd_documents.select("doc_id", "text", "source"), labels)
    assert sorted(filter_audit.counted_masks(renamed, labels.selectExpr("*", "1 AS good", "2 AS mask")).collect()) == sorted(plain.collect())


def test_audit_of_other_filters(spark):
    counted = spark.createDataFrame([("p", 0b11, 5, 1, 0), ("p", 0b01, 2, 0, 2), ("p", 0, 3, 3, 0)], "part string, mask int, docs bigint, good bigint, toxic bigint")
    got = as_audit(filter_audit.removal_audit(counted, "xy"))
    assert got == {("p", "xy", 1): (3, 7, 0, 2, 1, 2, 9), ("p", "xy", 2): (3, 0, 5, 0, 0, 0, 5),
                   ("p", "yx", 1): (5, 5, 0, 0, 1, 0, 5), ("p", "yx", 2): (3, 2, 5, 2, 0, 2, 9)}


# ---- clustering ----------------------------------------------------------------------------

def brute_clusters(rows, clusters=40, rounds=5):
    """Lloyd's rounds on plain whole numbers."""
    kept = [(i, [math.floor(256 * float(x)) for x in e]) for i, e in rows
            if e is not None and len(e) == 64 and all(x is not None and math.isfinite(x) for x in e)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in order[:clusters]]
    points = np.array([v for _, v in kept], object)

    def assign():
        distances = np.stack([((points - np.array(c, object)) ** 2).sum(1) for c in centers], 1)
        return [min(range(len(centers)), key=lambda k: (row[k], k)) for row in distances], distances

    for _ in range(rounds):
        nearest, _ = assign()
        for k in range(len(centers)):
            own = [v for (_, v), c in zip(kept, nearest, strict=True) if c == k]
            centers[k] = [sum(column) // len(own) for column in zip(*own)] if own else centers[k]
    nearest, distances = assign()
    spent = [int(distances[n, c]) for n, c in enumerate(nearest)]
    inertia = [sum(d for d, c in zip(spent, nearest, strict=True) if c == k) for k in range(len(centers))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return [(i, c, d, inertia[c], sum(spent), digests[c]) for (i, _), c, d in zip(kept, nearest, spent, strict=True)]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_brute_force(spark, scale):
    rows = spark.read.parquet(f"{scale_folder(scale)}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert ordered(centroids.embedding_clusters(spark, scale_folder(scale)).collect()) == ordered(brute_clusters(rows))


def test_clusters_of_odd_vectors_and_any_block_width(spark):
    rng = random.Random(7)
    rows = [(k, [rng.choice([-0.51, 0.0, 0.25, 3.7]) for _ in range(64)]) for k in range(90)]
    rows += [(200, rows[0][1])] * 30 + [(None, rows[1][1]), (201, None), (202, []), (203, [0.1] * 63), (204, [0.1] * 63 + [None]),
                                       (205, [0.1] * 63 + [float("nan")]), (206, [0.1] * 63 + [float("-inf")])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id bigint, embedding array<double>, v int, ids string").repartition(5)
    expected = ordered(r[:3] for r in brute_clusters(rows))
    for block in (1, 3, 8, 64):
        assert ordered(centroids.clustered(centroids.whole_vectors(table), block=block)[0].collect()) == expected
    few = table.where("vec_id < 3")
    assert ordered(centroids.clustered(centroids.whole_vectors(few))[0].collect()) == ordered(r[:3] for r in brute_clusters(rows[:3]))
    assert centroids.clustered(centroids.whole_vectors(table.limit(0)))[0].count() == 0


def test_vectors_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9] * 64)], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="beyond"):
        centroids.clustered(centroids.whole_vectors(table))


# ---- token counts --------------------------------------------------------------------------

@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_token_counts_are_the_librarys(spark, library, scale):
    docs = spark.read.parquet(f"{scale_folder(scale)}/documents.parquet").select("doc_id", "text").collect()
    counts = [len(e.ids) for e in library.encode_batch([d.text or "" for d in docs], add_special_tokens=False)]
    expected = [(d.doc_id, len((d.text or "").encode()), n, n > 512) for d, n in zip(docs, counts, strict=True)]
    assert ordered(tokens.document_tokens(spark, scale_folder(scale)).collect()) == ordered(expected)


def test_token_counts_of_odd_texts(library, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_KEPT", 50)
    counter, rng = tokens.TokenCounter(tokens.read_vocabulary()), random.Random(3)
    texts = ["", " ", "\n\n  x", "a" * 30_000, "ab" * 9_000 + " ", "I'll we've 'S 's's", "<|endoftext|>", "x <|endoftext|><|endoftext|> y", "<|endoftext",
             "naïve 東京 🙂🙂 ½ ٣٤   x", "\x00\x1c\x85﻿", "  two   spaces  "]
    texts += ["".join(rng.choices("aeth in'\n1.é東🙂", k=rng.randrange(60))) for _ in range(2000)]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(None) == 0 and len(counter) <= 50


def test_other_kinds_of_vocabulary_are_refused():
    parsed = json.loads(tokens.read_vocabulary())
    parsed["model"]["end_of_word_suffix"] = "</w>"
    with pytest.raises(ValueError, match="byte-level"):
        tokens.TokenCounter(json.dumps(parsed).encode())
