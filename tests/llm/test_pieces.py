"""Piece ids against the SentencePiece library, for both kinds of vocabulary; round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tests.conftest import scale_folder
from tripgraph.llm import pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model()


def as_unigram(model: bytes) -> bytes:
    """The same pieces, to be segmented by their scores (made up for the test: the longer, the better)."""
    parsed = model_format.ModelProto.FromString(model)
    parsed.trainer_spec.model_type = 1
    for k, piece in enumerate(parsed.pieces):
        if piece.type == pieces.NORMAL:
            piece.score = -12 + 2 * len(piece.piece) ** 0.5 - k * 1e-5
    return parsed.SerializeToString()


def samples() -> list[str]:
    """Made-up texts: words, runs of blanks and letters, other scripts, bytes outside the vocabulary."""
    rng = random.Random(5)
    letters = ["a", "e", "th", "in", "er", " ", "  ", "\n", "\t", "é", "ß", "z", "q", "的", "😀", "́", "0", "12", ".", "!!", "A", "The"]
    odd = ["", " ", "   a", "a ", "Hello  world \n x ", "aaaaaaaaaaa", "x" * 5000, "\x00", " 　 b", "ﬁ ①"]
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(600)]


def test_byte_pair_ids_match_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.Vocabulary(model)
    for text in samples():
        ids = [int.from_bytes(own.encode(text)[k:k + 4], "little") for k in range(0, len(own.encode(text)), 4)]
        assert ids == library.encode(text), repr(text[:80])
        assert own.decode(pa.array([None, ids, [], ids], pa.list_(pa.int32()))).to_pylist() == [None, text, "", text]


def test_unigram_scores_match_the_library(model):
    changed = as_unigram(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=changed)
    own = pieces.Vocabulary(changed)
    for text in samples():
        raw = own.encode(text)
        ids = [int.from_bytes(raw[k:k + 4], "little") for k in range(0, len(raw), 4)]
        total = sum(own.score[k] for k in ids if k not in own.byte_of)
        best = sum(own.score[k] for k in library.encode(text) if k not in own.byte_of)
        assert total == pytest.approx(best, abs=1e-2), repr(text[:80])
        assert own.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [text]


def test_stored_documents_match_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(f"{scale_folder('odd')}/documents.parquet")
    got = pieces.encoded_documents(docs.withColumn("n_pieces", F.lit("clash"))).collect()
    assert len(got) == docs.count()
    for row in got:
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))
    report = pieces.document_pieces(spark, scale_folder("odd"))
    assert report.where("same_text = false").count() == 0


def test_bytes_that_are_no_characters(model):
    own = pieces.Vocabulary(model)
    rows = pa.array([[own.ids["▁a"], own.bytes[0xC3]], [own.ids["▁a"]]], pa.list_(pa.int32()))
    assert own.decode(rows).to_pylist() == ["a\ufffd", "a"]
    assert own.decode(rows.slice(1)).to_pylist() == ["a"]


def test_frequent_words_stay_known(model, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_KEPT", 10)
    own, computed = pieces.Vocabulary(model), []
    plain = own.ids_of
    own.ids_of = lambda word: computed.append(word) or plain(word)
    for k in range(200):
        own.encode(f"often new{k}x")
    assert computed.count("▁often") == 1 and len(own) + len(own.older) <= 20


def test_signs_after_accented_words_make_no_new_words(model):
    own = pieces.Vocabulary(model)
    assert own.words.findall("▁élève,▁élève.") == ["▁élève", ",", "▁élève", "."]


def test_words_that_occur_once_push_out_none_that_occur_often(model, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_KEPT", 10)
    own = pieces.Vocabulary(model)
    own.encode("often often" + "".join(f" {a}{b}" for a in "abcdefgh" for b in "klmnopqr"))
    assert "▁often" in own


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pieces.encoded_documents(docs).collect() == []
