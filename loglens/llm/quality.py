"""Quality rules for documents: counts over the text, and closeness to trusted text.

Everything here is a column expression or a DataFrame operation. The closeness is
the log-likelihood ratio of a document's hashed word n-grams between two
multinomials: one counted on trusted documents, one on the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
TRUSTED_ROWS = 20_000
PRIOR = 40  # counts that each bucket is given at the corpus frequency: a small corpus decides little
LEAST_RATIO = -0.03  # trusted text lies around zero, and unseen good text not far below
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """What white space separates; none for a null text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))


def _with_twin(items: Column, key: Callable[[Column], Column]) -> Column:
    """Those entries of a sorted array whose key equals a neighbour's."""
    return F.filter(items, lambda x, i: (key(F.get(items, i + 1)) == key(x)) | (key(F.get(items, i - 1)) == key(x)))


def repeated_words(words: Column, hashes: Column, n: int = 3) -> Column:
    """Number of words in ``n``-word windows that the array holds more than once.

    ``hashes`` has a hash of each word. Window hashes and positions share one long
    each, so that a plain sort brings likely twins together; their words then decide.
    """
    size = F.size(words)
    above = F.expr("-1L") * F.pow(F.lit(2.0), F.length(F.bin(size))).cast("long")  # the bits above a position

    def counted(above: Column) -> Column:
        hashed = F.transform(
            F.sequence(F.lit(0), size - n),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]).bitwiseAND(above).bitwiseOR(i.cast("long")),
        )
        likely = _let(F.sort_array(hashed), lambda s: _with_twin(s, lambda x: x.bitwiseAND(above)))
        places = F.transform(likely, lambda x: x.bitwiseAND(F.bitwise_not(above)).cast("int"))
        spelled = F.transform(places, lambda i: F.struct(F.array_join(F.slice(words, i + 1, n), " ").alias("w"), i.alias("i")))
        twins = _let(F.sort_array(spelled), lambda s: _with_twin(s, lambda x: x["w"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda x: F.sequence(x["i"], x["i"] + n - 1)))))

    return F.when(size <= n, F.lit(0)).otherwise(_let(above, counted)).cast("long")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _word_bucket(h: Column) -> Column:
    return h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _pair_bucket(hashes: Column, i: Column) -> Column:
    return _word_bucket(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)))


def _measured(docs: DataFrame, ratios: Column, carry: tuple[str, ...]) -> DataFrame:
    """The counts of the base rules, and the sum of ``ratios`` over the n-grams."""
    text = F.coalesce("text", F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")

    def row(words: Column, hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.get(ratios, _word_bucket(h)) + F.get(ratios, _pair_bucket(hashes, i)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_words(words, hashes).alias("n_repeat_words"),
            F.aggregate(each, F.lit(0.0), lambda total, x: total + x).alias("total"),
        )

    made = _let(words_of(F.col("text")), lambda words: _let(_hashes(words), lambda hashes: row(words, hashes)))
    return docs.select(*carry, F.inline(F.array(made)))


def ngram_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of trusted to corpus frequency for each of ``BUCKETS`` hashed n-grams.

    The corpus is every row of ``docs``. At most ``TRUSTED_ROWS`` trusted ids, those
    of smallest hash, are used. Counts are smoothed by the corpus frequencies, so
    rare n-grams weigh little, and without trusted text every ratio is zero.
    """
    chosen = trusted.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_ROWS)
    marked = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left")
    both = lambda hashes: F.transform(hashes, lambda h, i: _pair_bucket(hashes, i) * BUCKETS + _word_bucket(h))
    words = marked.select(F.col("_id").isNotNull().cast("long").alias("good"), F.explode(_let(_hashes(words_of(F.col("text"))), both)).alias("both"))
    grams = words.select("good", F.explode(F.array(F.col("both") % BUCKETS, F.floor(F.col("both") / BUCKETS).cast("int"))).alias("bucket"))
    counts = {r[0]: r[1:] for r in grams.groupBy("bucket").agg(F.count("*"), F.sum("good")).collect()}
    total, good = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not good:
        return [0.0] * BUCKETS
    weight = float(PRIOR * BUCKETS)
    every = [(counts.get(b, (0, 0))[0] + 1) / (total + BUCKETS) for b in range(BUCKETS)]
    trust = [(counts.get(b, (0, 0))[1] + weight * every[b]) / (good + weight) for b in range(BUCKETS)]
    return [math.log(t / e) for t, e in zip(trust, every)]


def judged(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``carry``, counts, ``base_failed``, ``ratio`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``trusted`` the ``doc_id`` of documents known
    to be good. A document fails the base rules with fewer than 50 words or with
    over half its words in repeated 3-word windows. Of the others, those are kept
    whose ``ratio``, the mean log-likelihood ratio of their n-grams, is at least
    ``least_ratio``. A null or empty text has no words and fails.
    """
    ratios = ngram_ratios(docs, trusted)
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    return (
        _measured(docs, table, carry)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("ratio", F.col("total") / F.greatest(2 * F.col("n_words"), F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
        .drop("total")
    )
