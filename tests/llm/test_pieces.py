"""Encoding against the sentencepiece library, round trips, and sums over segmentations."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import language, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(MODEL)


def odd_texts():
    """Made-up texts with spaces, line ends, rare characters and the space mark itself."""
    rng = random.Random(4)
    letters = "abcdeéß日本語🙂 \n\t▁  the and ing tion"
    return [None, "", " ", "  two  spaces ", "▁▁ mark ▁", "\U0010ffff\x00\x01", "x" * 3000] + [
        "".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(60)
    ]


def test_decoding_returns_every_text(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string").withColumn("piece_ids", F.lit(1))
    encoded = pieces.encode(docs, MODEL)
    out = {r.doc_id: r.decoded for r in pieces.decode(encoded, MODEL).collect()}
    assert out == {i: t or "" for i, t in enumerate(odd_texts())}
    assert pieces.encode(docs.where("false"), MODEL).count() == 0


def best_score(word, vocabulary, scores):
    """Plain dynamic programme over one word."""
    best = [0.0] + [-math.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            own = scores.get(word[start:end], vocabulary.unknown if end - start == 1 else -math.inf)
            best[end] = max(best[end], best[start] + own)
    return best[-1]


def test_segmentation_has_the_best_score(vocabulary):
    scores = {vocabulary.spelled[i].decode(): vocabulary.scores[i] for i in vocabulary.ids}
    text = "The internationalisation of unbelievable Übergrößen, naturellement wordsegmentation"
    for word in pieces.words_of(text):
        ids = next(pieces.segmented([word], vocabulary))
        assert b"".join(vocabulary.spelled[i] for i in ids).decode() == word.replace(pieces.SPACE, " ")
        assert math.isclose(vocabulary.scores[ids].sum(), best_score(word.replace(pieces.SPACE, " "), vocabulary, scores))


def test_long_words_are_cut_only_where_no_piece_reaches_across(vocabulary):
    # Made-up text without spaces.
    text = "日本語の文章unbelievable\nInternationalisierung=====\n" * 3
    whole = pieces.words_of(text)
    parts = vocabulary.words(text)
    assert "".join(parts) == "".join(whole) and len(parts) > len(whole) == 1
    assert np.concatenate([next(pieces.segmented([p], vocabulary)) for p in parts]).tolist() == next(pieces.segmented(whole, vocabulary)).tolist()
    logs = np.log(np.random.default_rng(2).random((vocabulary.size + 1, 2)))
    apart = sum(language.word_scores([p], vocabulary, logs) for p in parts)
    assert np.allclose(apart, language.word_scores(whole, vocabulary, logs))


def test_long_words_alone_give_the_same_as_in_groups(vocabulary, monkeypatch):
    # Made-up words, also with characters that no piece holds.
    words = ["x" * 300, "=-" * 150, ("unbelievable" * 25), "".join(random.Random(3).choices("abtheingß日\U0010fffe", k=300)), pieces._TYPED_SPACE * 300]
    logs = np.log(np.random.default_rng(5).random((vocabulary.size + 1, 3)) * 1e-6)
    together = [ids.tolist() for ids in pieces.segmented(words, vocabulary)]
    scores = language.word_scores(words, vocabulary, logs)
    monkeypatch.setattr(pieces, "ALONE", 10)
    monkeypatch.setattr(language, "ALONE", 10)
    assert [ids.tolist() for ids in pieces.segmented(words, vocabulary)] == together
    assert np.allclose(language.word_scores(words, vocabulary, logs), scores, rtol=1e-12)


def test_word_score_sums_all_segmentations(vocabulary):
    rng = np.random.default_rng(1)
    logs = np.log(rng.random((vocabulary.size + 1, 2)))
    ids = {vocabulary.spelled[i].decode(): i for i in vocabulary.ids}

    def total(word, lang):
        if not word:
            return 1.0
        starts = [(word[:n], word[n:]) for n in range(1, len(word) + 1)]
        return sum(math.exp(logs[ids.get(a, -1), lang]) * total(b, lang) for a, b in starts if a in ids or len(a) == 1)

    words = ["▁there", "▁ab日de"]
    found = language.word_scores(words, vocabulary, logs)
    for w, word in enumerate(words):
        for lang in range(2):
            assert math.isclose(found[w, lang], math.log(total(word.replace(pieces.SPACE, " "), lang)), rel_tol=1e-9)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    stems = {"en": "the of and house with that from this".split(), "de": "der die und haus mit dass von nicht".split()}
    rows = [(i, " ".join(rng.choices(stems[lang], k=12)), lang) for i in range(120) for lang in [rng.choice(["en", "de"])]]
    rows += [(500, None, "en"), (501, "123 !?", "de"), (502, "the house", None), (503, "", None), (504, "5² ½", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = F.col("doc_id") % 5 == 0
    out = {r.doc_id: r for r in language.identified(docs, MODEL, held).collect()}
    assert all(out[i].lang_pred == lang and out[i].score > 0.9 for i, _, lang in rows[:120])
    assert [out[i].lang_pred for i in (500, 501, 502, 503, 504)] == ["und", "und", "en", "und", "und"]
    nothing = language.identified(docs, MODEL, F.lit(True)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_held_out_accuracy_on_the_sample_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identified(docs, MODEL, held).join(docs.where(held).where("lang IS NOT NULL"), "doc_id")
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * rows > 0
