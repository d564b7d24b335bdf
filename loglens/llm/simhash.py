"""Near duplicates by SimHash, with tables that miss no close pair.

A text's fingerprint has a bit for the majority of its word shingles' hashes.
Fingerprints within ``distance`` differing bits are linked. Each bit position
gets a vector of ``distance + 1`` bits; each non-zero vector ``v`` makes a table
whose mask keeps the positions with an odd product with ``v``. The vectors of
``distance`` differing positions leave some ``v`` orthogonal to all of them, so
in that table the two masked fingerprints are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.tables import written

BUCKET_LIMIT = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text; a text without words has fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, digest = [0, *ends], xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(words)) - 1 :]
    hashes = np.array([digest(joined[s : e - 1], 42) for s, e in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def masks(distance: int) -> list[int]:
    """Masks of the covering tables, as signed 64-bit integers."""
    size = 1 << (distance + 1)
    vectors = [1 + i % (size - 1) for i in range(64)]
    kept = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def _apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_links(prints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``distance`` bits.

    In a bucket of at most ``bucket_limit`` fingerprints each link is found by
    comparing. The fingerprints of a larger bucket are listed under all their
    variants with half as many changed bits: two close fingerprints have a variant
    in common, and no variant can have many owners.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks(distance))])
    keyed = prints.select("print", F.inline(tables))
    sizes = keyed.groupBy("table", "key").count().where("count > 1")
    keyed = written(keyed.join(sizes, ["table", "key"]), "buckets")
    small = keyed.where(F.col("count") <= bucket_limit).groupBy("table", "key").agg(F.sort_array(F.collect_set("print")).alias("all"))
    large = keyed.where(F.col("count") > bucket_limit).select("print", F.col("print").alias("variant")).distinct()
    flips = F.array(*[F.lit(f).cast("long") for f in (0, *(1 << i for i in range(63)), -(1 << 63))])
    for _ in range((distance + 1) // 2):  # one changed bit more in each round
        large = large.select("print", "variant", F.explode(flips).alias("flip"))
        large = large.select("print", F.col("variant").bitwiseXOR(F.col("flip")).alias("variant")).distinct()
    met = large.groupBy("variant").agg(F.sort_array(F.collect_set("print")).alias("all")).where("size(all) > 1")
    if distance % 2 == 0:  # all owners of a variant are close, so one star links them
        stars = met.select(F.explode("all").alias("a"), F.element_at("all", 1).alias("b")).where("a <> b")
        groups = small.select("all")
    else:
        stars, groups = None, small.select("all").union(met.select("all"))
    pairs = groups.select("all", F.posexplode("all").alias("i", "a")).select(
        "a", F.explode(F.filter(F.slice("all", F.lit(1), F.col("i")), lambda b: _apart(F.col("a"), b) <= distance)).alias("b")
    )
    return (pairs.union(stars) if stars else pairs).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``. Words are what white space separates,
    A-Z lower-cased. ``fingerprint`` is the SimHash as 16 hex digits, and
    ``component_id`` the smallest ``doc_id`` that links of at most ``distance``
    differing bits lead to, the document itself included. Null and empty texts
    have fingerprint zero and link like any other. Equal fingerprints are joined
    before linking, so a large group of copies counts as one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = written(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"), "fingerprints")
    prints = known.groupBy("print").agg(F.min("doc_id").alias("least"))
    found = components(close_links(prints.select("print"), distance))
    rooted = prints.join(found, prints["print"] == found["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = rooted.join(groups, "root").select(F.col("print").alias("_print"), "component_id")
    return known.join(of_print, F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
