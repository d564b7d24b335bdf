"""Source differences against plain Python over made-up and sample documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loglens.llm import divergence, jobs
from loglens.llm.divergence import source_divergence


def by_hand(rows, min_docs, top=10):
    """The same result, term by term, for every two sources."""
    texts, in_docs, counts, sources = [], defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        texts.append((lang, source, terms))
        sources[lang].add(source)
        in_docs[lang].update(set(terms))
    kept = {lang: {t for t, n in in_docs[lang].items() if n >= min_docs} for lang in sources}
    for lang, source, terms in texts:
        for group in ((lang, source), (lang, None)):
            counts[group].update(t for t in terms if t in kept[lang])
    out = []
    share = lambda lang, source, t: 1 + 10**9 * (counts[lang, source][t] + 2) // (sum(counts[lang, source].values()) + 2 * len(kept[lang]))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        shares = {s: {t: share(lang, s, t) for t in kept[lang]} for s in [*names, None]}
        for s in names:
            pairs = [(-sum(apart(shares[s][t], shares[o][t]) for t in kept[lang]), o.encode(), o) for o in names if o != s]
            own = [(-apart(shares[s][t], shares[None][t]), t.encode(), t) for t in kept[lang] if counts[lang, s][t] and shares[s][t] > shares[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_small_documents(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", 50)  # several blocks of terms
    rng = random.Random(3)
    words = ["the", "The", "naïve", "ÉTÉ", "日本", "a", "x1y", "it's", "_", "😀", "zz", "q\x00r", "of"]
    rows = []
    for _ in range(150):
        source = rng.choice(["s1", "s2", "S2", "", None, "ü", "s 3"])
        text = "".join(rng.choice(words[: rng.randint(3, 13)]) + rng.choice("  \n-") for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice([text, text, None, ""]), rng.choice(["en", "de", None, "d e"]), source))
    rows += [("rare words only", "fr", "s1"), (None, "fr", "s2"), ("the " * 30000, "en", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, *row, "x", 0) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string, term string, id int")
    out = sorted(tuple(r) for r in source_divergence(docs, min_docs=4).collect())
    assert out == by_hand(rows, 4)
    assert {r[4] for r in out if r[0] == "fr"} == {0}


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([("a b", "en", "s1"), ("a c", "en", "s2"), ("a", "de", "s1")], "text string, lang string, source string")
    out = sorted(tuple(r) for r in source_divergence(docs).collect())
    assert out == [("en", "s1", "pair", "s2", 0, 1), ("en", "s2", "pair", "s1", 0, 1)]
    assert source_divergence(docs.where("false")).count() == 0


def test_sample_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(tuple(r) for r in jobs.source_vocabulary(spark, odd).collect()) == by_hand(rows, 10)


def test_texts_are_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    rows = [(f"word{i % 3} of", "en", f"s{i % 2}") for i in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    docs = docs.withColumn("text", F.udf(read, "string")("text"))
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == by_hand(rows, 10)
    assert reads.value == len(rows)
