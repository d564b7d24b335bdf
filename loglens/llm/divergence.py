"""How far the sources of a corpus differ in their vocabulary, language by language.

Every task counts the terms of its documents by language and source, and one shuffle by
language and term brings the counts together. There a language keeps the terms that
enough of its documents have. Sources are compared by the triangular discrimination of
their smoothed term shares, in whole numbers: with shares ``p`` and ``q`` in billionths,
a term adds ``floor((p - q)^2 / (p + q))``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import written
from loglens.llm.textblocks import blocks

UNIT = 1_000_000_000
_BLOCK_CELLS = 1 << 20
_TEXT_BYTES = 1 << 23  # text whose terms a task counts at once
_COUNTS = "lang string, source string, term string, n long, docs long"
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))  # a space for all but letters


def _terms(data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Where each term of a block starts, and the lower-cased terms."""
    data = np.frombuffer(data.tobytes().translate(_LOWERED), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return starts, pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def _counted(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """The terms of each language and source, and a row without a term for each of them."""
    groups = docs.select(["lang", "source"]).group_by(["lang", "source"], use_threads=False).aggregate([])
    names = {pair: i for i, pair in enumerate(zip(*(c.to_pylist() for c in groups.columns)))}
    group = np.array([names[pair] for pair in zip(docs["lang"].to_pylist(), docs["source"].to_pylist())], np.int64)
    langs, sources = (groups[c].combine_chunks().cast(pa.string()) for c in ("lang", "source"))
    none = pa.array(np.zeros(len(langs), np.int64))
    yield pa.RecordBatch.from_arrays([langs, sources, pa.nulls(len(langs), pa.string()), none, none], ["lang", "source", "term", "n", "docs"])
    for row, data, texts in blocks(docs["text"], limit=_TEXT_BYTES):
        starts, terms = _terms(data)
        if not len(starts):
            continue
        coded = terms.dictionary_encode()
        size, code = len(coded.dictionary), np.asarray(coded.indices)
        doc = np.searchsorted(texts, starts, "right") - 1 + row
        found, n = np.unique(group[doc] * size + code, return_counts=True)
        in_docs = np.unique(doc * size + code)
        _, n_docs = np.unique(group[in_docs // size] * size + in_docs % size, return_counts=True)
        of = pa.array(found // size)
        columns = [langs.take(of), sources.take(of), coded.dictionary.take(pa.array(found % size)).cast(pa.string()), pa.array(n), pa.array(n_docs)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def _counted_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= _TEXT_BYTES:
            yield from _counted(pa.Table.from_batches(held))
            held = []
    if held:
        yield from _counted(pa.Table.from_batches(held))


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, n, id, lang_n, leads`` of the terms in at least ``min_docs`` documents of a language.

    ``n`` counts a term's occurrences in the source and ``lang_n`` those in the language.
    ``id`` is a number for the language's term, and ``leads`` marks one of its rows. A row
    with a null ``term`` stands for each source, whether or not it has such terms.
    """
    parts = docs.select("lang", "source", "text").mapInArrow(_counted_texts, _COUNTS).repartition("lang", "term")
    summed = parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    rows = summed.withColumn("row", F.monotonically_increasing_id()).select(
        "lang", "source", "term", "n", "row", *[f(c).over(of_term).alias(a) for f, c, a in ((F.min, "row", "id"), (F.sum, "n", "lang_n"), (F.sum, "docs", "lang_docs"))]
    )
    kept = rows.where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs))
    leads = (F.col("term").isNotNull() & (F.col("row") == F.col("id"))).alias("leads")
    return written(kept.select("lang", "source", "term", "n", "id", "lang_n", leads), "term-counts")


def _whole(a: Column, b: Column) -> Column:
    """``a`` divided by ``b``, rounded down to a whole number."""
    return F.call_function("div", a, b)


def _share(n: Column, total: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` counts, in billionths."""
    whole = total + 2 * F.col("size")
    return F.when(whole > 0, 1 + _whole((n + 2).cast("decimal(20,0)") * UNIT, whole.cast("decimal(20,0)")))


def _apart(p, q):
    return (p - q) ** 2 // (p + q)


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Every two sources' summed differences over one block of a language's terms.

    ``rows`` has a row without ``id`` for each source, whose ``p`` is the share of a term
    that the source lacks, and one for each term that a source has. Terms that both
    sources lack are left out.
    """
    groups = rows[rows["id"].isna()].sort_values("source")
    names, absent = groups["source"].to_numpy(object), groups["p"].fillna(1).to_numpy(np.int64)
    cells = rows[rows["id"].notna()]
    owner = np.searchsorted(names, cells["source"].to_numpy(object))
    _, term = np.unique(cells["id"].to_numpy(np.int64), return_inverse=True)
    share = cells["p"].to_numpy(np.int64)
    order = np.argsort(owner, kind="stable")
    owner, term, share = owner[order], term[order], share[order]
    starts = np.searchsorted(owner, np.arange(len(names) + 1))
    values, seen = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for g in range(len(names) - 1):
        mine = slice(starts[g], starts[g + 1])
        rest = slice(starts[g + 1], None)
        own = np.full(term.max(initial=-1) + 1, absent[g])
        has = np.zeros(len(own), bool)
        own[term[mine]], has[term[mine]] = share[mine], True
        both = has[term[rest]]
        theirs = owner[rest]
        # Their terms, and those of mine that they lack: all of mine less the common ones.
        sums = np.zeros(len(names), np.int64)
        np.add.at(sums, theirs, _apart(own[term[rest]], share[rest]) - np.where(both, _apart(own[term[rest]], absent[theirs]), 0))
        shares, times = np.unique(share[mine], return_counts=True)
        sums[g + 1 :] += (_apart(shares[:, None], absent[None, g + 1 :]) * times[:, None]).sum(axis=0)
        values.append(sums[g + 1 :])
        seen.append(len(share[mine]) + np.bincount(theirs, ~both, len(names)).astype(np.int64)[g + 1 :])
    first, second = np.triu_indices(len(names), 1)
    return pd.DataFrame(
        {
            "lang": np.full(len(first), rows["lang"].iloc[0], object),
            "source": names[first],
            "item": names[second],
            "value": np.concatenate(values),
            "seen": np.concatenate(seen),
        },
        dtype=object,
    )


def _pairs(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, both ways round."""
    n_groups, n_terms = groups.groupBy("lang").agg(F.count("*").alias("n"), F.max("size").alias("size")).agg(F.max("n"), F.sum("size")).first()
    blocks = 1 + (n_groups or 0) * (n_terms or 0) // _BLOCK_CELLS
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    marks = groups.select("lang", block.alias("block"), "source", F.lit(None).cast("long").alias("id"), F.col("absent").alias("p"))
    rows = marks.union(cells.select("lang", (F.col("id") % blocks).cast("int"), "source", "id", "p"))
    parts = rows.groupBy("lang", "block").applyInPandas(_compared, "lang string, source string, item string, value long, seen long")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    of = lambda name: groups.select(F.col("lang").alias(f"{name}_lang"), F.col("source").alias(name), F.col("absent").alias(f"{name}_absent"), "size")
    first, second = of("_a"), of("_b").drop("size")
    joined = summed.join(first, (F.col("lang") == F.col("_a_lang")) & (F.col("source") == F.col("_a"))).join(
        second, (F.col("lang") == F.col("_b_lang")) & (F.col("item") == F.col("_b"))
    )
    p, q = F.col("_a_absent"), F.col("_b_absent")
    lacking = F.coalesce((F.col("size") - F.col("seen")) * _whole((p - q) * (p - q), p + q), F.lit(0))
    value = (F.col("value") + lacking).alias("value")
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return joined.select("lang", F.inline(ways), value)


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any of them counts as an empty
    string. Part ``pair`` ranks all other sources of the language by their distance, zero
    where the language has no frequent terms. Part ``term`` ranks up to ``top_terms`` terms
    that the source uses more than its language does. Ranks start at 1 with the largest
    value; equal values are in the order of their bytes. Without documents there are no rows.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(filled, min_docs)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("leading"))
    of_lang = Window.partitionBy("lang")
    groups = totals.select("lang", "source", "total", F.sum("leading").over(of_lang).alias("size"), F.sum("total").over(of_lang).alias("lang_total"))
    groups = written(groups.withColumn("absent", _share(F.lit(0), F.col("total"))), "source-sizes")

    shares = _share(F.col("n"), F.col("total")).alias("p"), _share(F.col("lang_n"), F.col("lang_total")).alias("q")
    cells = counts.where("term IS NOT NULL").join(groups, ["lang", "source"]).select("lang", "source", "term", "id", *shares)
    p, q = F.col("p"), F.col("q")
    above = cells.where(p > q)
    value = _whole((p - q) * (p - q), p + q)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    own = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    others = _pairs(groups, cells).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return others.select("*", rank).union(own.select("*", rank).where(F.col("rank") <= top_terms))
