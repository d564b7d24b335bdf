"""Quality counts against plain Python, and the verdicts on good and damaged prose."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loglens.llm import quality
from loglens.llm.quality import judged


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {g for g, n in Counter(grams).items() if n > 1}
    repeated = {i + k for i, g in enumerate(grams) if g in often for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def prose(rng, n):
    """Made-up sentences; the damaged ones below carry symbols on every word."""
    return "".join(rng.choice(["the", "of", "house", "été", "日本", "run", "x"]) + rng.choice("  \n\t") for _ in range(n))


def test_counts_and_verdicts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PRIOR", 1)
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 400))) for i in range(60)]
    fresh = lambda i: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('klmnop')}" for _ in range(200))
    rows += [(100 + i, fresh(i)) for i in range(90)] + [(200 + i, fresh(i).replace(" ", "## ")) for i in range(20)]
    rows += [(300, None), (301, ""), (302, " \n\x0b "), (303, "a b c " * 3000), (304, "\x85  a b"), (305, "<|> a\n\na\n a\na")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, ratio int")
    trusted = spark.range(100, 190).withColumnRenamed("id", "doc_id")
    out = {r.doc_id: r for r in judged(docs, trusted).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {d: tuple(r[n] for n in names) for d, r in out.items()} == {d: counts(t) for d, t in rows}
    assert all(out[100 + i].kept for i in range(40))
    assert not any(out[200 + i].kept for i in range(20))


def test_without_trusted_text_only_base_rules_count(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "a b")], "doc_id long, text string")
    none = docs.where("false")
    assert {r.doc_id: (r.ratio, r.kept) for r in judged(docs, none).collect()} == {1: (0.0, True), 2: (0.0, False)}
    assert judged(none, none).count() == 0


def test_plan_has_no_python(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    judged(docs.where(F.col("doc_id") > 0), docs).explain()
    assert "Python" not in capsys.readouterr().out
