"""Benchmark passages inside training documents, found by winnowed word n-grams.

An item's text is cut into windows of ``window_words`` words. Every window holds a
*fingerprint*, the word k-gram with the smallest hash among those in it, so a
passage shared for a whole window always shares a fingerprint. Documents are
fingerprinted in the same way and joined with the sorted fingerprints of the
items. Each hit is then extended to the windows around it, whose words must be
equal. Items shorter than a window are matched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import written
from loglens.llm.textblocks import RangeHash, blocks, mixed, sliding_min

GRAM_WORDS = 4
_SCAN = "doc_id long, n_words long, hits array<struct<start:int,stop:int>>, item_ids array<string>"

_lower = np.arange(256, dtype=np.uint8)
_lower[0x41:0x5B] += 32
_in_word = np.zeros(256, bool)
_in_word[0x30:0x3A] = _in_word[0x61:0x7B] = _in_word[0x80:] = True


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and the start and end of every word (letters, digits, non-ASCII)."""
    data = _lower[data]
    edge = np.flatnonzero(np.diff(_in_word[data].astype(np.int8), prepend=0, append=0))
    return data, edge[::2], edge[1::2]


def _has_window(window_words: int) -> Column:
    words = F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    return F.coalesce(F.size(words) >= window_words, F.lit(False))


def long_items(items: DataFrame, window_words: int = 10) -> DataFrame:
    """The items whose text has a whole window of words; shorter ones say little about a document."""
    return items.where(_has_window(window_words))


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` neighbouring words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i]
    return mixed(out)


def _fingerprints(words: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every run of windows that share one, and where each run starts.

    The starts end with the number of windows. There must be a whole window.
    """
    least = sliding_min(_grams(words, GRAM_WORDS), window_words - GRAM_WORDS + 1)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[starts], np.append(starts, len(least))


def _is_in(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys) or not len(values):
        return np.zeros(len(values), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)] == values


def item_index(items: list[tuple[object, str]], window_words: int) -> dict:
    """Fingerprints, window hashes by length, and the items of every window's words."""
    windows: dict[bytes, set[str]] = {}
    hashes: dict[int, list[np.ndarray]] = {}
    prints = [np.zeros(0, np.uint64)]
    for item, text in items:
        data, starts, ends = words_of(np.frombuffer(text.encode(), np.uint8))
        if not len(starts):
            continue
        n, buffer = min(window_words, len(starts)), data.tobytes()
        words = RangeHash(data)(starts, ends)
        hashes.setdefault(n, []).append(_grams(words, n))
        if n == window_words:
            prints.append(np.unique(sliding_min(_grams(words, GRAM_WORDS), n - GRAM_WORDS + 1)))
        spelled = [buffer[s:e] for s, e in zip(starts, ends)]
        for i in range(len(spelled) - n + 1):
            windows.setdefault(b" ".join(spelled[i : i + n]), set()).add(str(item))
    return {"windows": windows, "hashes": {n: np.unique(np.concatenate(h)) for n, h in hashes.items()}, "prints": np.unique(np.concatenate(prints))}


def _candidates(words: np.ndarray, index: dict, window_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Window lengths, and the starts at which a window of an item may lie."""
    for n, hashes in index["hashes"].items():
        found = _grams(words, n)
        if n < window_words:
            yield n, np.flatnonzero(_is_in(found, hashes))
        elif len(found):
            prints, runs = _fingerprints(words, n)
            near = np.flatnonzero(np.repeat(_is_in(prints, index["prints"]), np.diff(runs)))
            yield n, near[_is_in(found[near], hashes)]


def _scan(index, window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                data, starts, ends = words_of(data)
                bounds = np.searchsorted(starts, offsets)  # the words of text i are bounds[i] : bounds[i + 1]
                hits: dict[int, list] = {}
                items: dict[int, set] = {}
                for n, places in _candidates(RangeHash(data)(starts, ends), index.value, window_words):
                    text = np.searchsorted(bounds, places, "right") - 1
                    inside = places + n <= bounds[text + 1]
                    for i, at in zip(text[inside].tolist(), places[inside].tolist()):
                        spelled = b" ".join(data[s:e].tobytes() for s, e in zip(starts[at : at + n], ends[at : at + n]))
                        if owners := index.value["windows"].get(spelled):
                            at -= int(bounds[i])
                            hits.setdefault(i, []).append({"start": at, "stop": at + n})
                            items.setdefault(i, set()).update(owners)
                rows = range(len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(rows)),
                        pa.array(np.diff(bounds)),
                        pa.array([hits.get(i, []) for i in rows], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                        pa.array([sorted(items.get(i, ())) for i in rows], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "hits", "item_ids"],
                )

    return run


def _text_prints(window_words: int):
    """For texts with a key: the key, fingerprint, start and stop of every run of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                data, starts, ends = words_of(data)
                if len(starts) < window_words:
                    continue
                bounds = np.searchsorted(starts, offsets)
                prints, runs = _fingerprints(RangeHash(data)(starts, ends), window_words)
                begins = np.union1d(runs[:-1], bounds[bounds < runs[-1]])  # a run ends with its text
                prints = prints[np.searchsorted(runs, begins, "right") - 1]
                text = np.searchsorted(bounds, begins, "right") - 1
                inside = begins + window_words <= bounds[text + 1]
                places = [begins - bounds[text], np.append(begins[1:], runs[-1]) - bounds[text]]
                columns = [batch.column(0).take(pa.array(row + text[inside])), pa.array(prints[inside].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(p[inside]) for p in places], ["key", "print", "start", "stop"])

    return run


def _text_windows(window_words: int, most: int = 10_000):
    """For texts with a key and runs of windows: the key, place and words of every window in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                data, starts, ends = words_of(np.frombuffer(text.as_py().encode(), np.uint8))
                last = len(starts) - window_words + 1
                for r in batch.column(2)[i].as_py():
                    for first in range(r["start"], min(r["stop"], last), most):
                        places = range(first, min(r["stop"], last, first + most))
                        spelled = [data[s:e].tobytes() for s, e in zip(starts[first : places.stop + window_words], ends[first:])]
                        words = [b" ".join(spelled[at - first : at - first + window_words]) for at in places]
                        keys = batch.column(0).take(pa.array([i] * len(places)))
                        yield pa.RecordBatch.from_arrays([keys, pa.array(places, pa.int32()), pa.array(words)], ["key", "start", "words"])

    return run


def _joined_hits(rows: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Hits of items that have a whole window, as :func:`_scan` gives them, by joins alone.

    Fingerprints are joined first. Only where they meet are windows spelled out and joined
    by their words. Documents without a hit are left out.
    """
    prints = lambda texts, key: texts.mapInArrow(_text_prints(window_words), f"key {key}, print long, start long, stop long")
    windows = lambda texts, key: texts.mapInArrow(_text_windows(window_words), f"key {key}, start int, words binary")
    items = items.select(F.col("item_id").cast("string"), "text")
    everywhere = F.array(F.struct(F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop")))
    owners = windows(items.select("item_id", "text", everywhere), "string").groupBy("words").agg(F.collect_set("key").alias("owners"))
    texts = rows.select("row", "text")
    shared = prints(texts, "long").join(prints(items, "string").select("print").distinct(), "print", "left_semi")
    runs = shared.groupBy(F.col("key").alias("row")).agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    hits = windows(texts.join(runs, "row").select("row", "text", "runs"), "long").join(owners, "words")
    place = F.struct("start", (F.col("start") + window_words).alias("stop"))
    return hits.select(F.col("key").alias("doc_id"), F.lit(0).cast("long").alias("n_words"), F.array(place).alias("hits"), F.col("owners").alias("item_ids"))


def _item_blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """Where benchmark items occur in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Returns for every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence of an item's window) and ``item_ids`` (sorted as strings).

    A benchmark of up to ``block_chars`` characters is sent to the executors, and the
    documents are read once. The fingerprints of a larger one are joined with those of
    the documents. Only its items shorter than a window are then sent, in blocks.
    Null texts have no words. Items without id or words match nothing; items that
    share an id count once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    large = (items.agg(F.sum(F.length("text"))).first()[0] or 0) > block_chars
    context = docs.sparkSession.sparkContext
    sent = items.where(~_has_window(window_words)) if large else items
    scans = [_scan(context.broadcast(item_index(block, window_words)), window_words) for block in _item_blocks(sent, block_chars)]
    if not large:
        found = texts.mapInArrow(scans[0], _SCAN)
    else:  # ids may repeat or lack, so the results meet by a stored number for each row
        rows = written(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        passes = [rows.select(F.col("row").alias("doc_id"), "text").mapInArrow(scan, _SCAN) for scan in scans]
        passes.append(_joined_hits(rows, long_items(items, window_words), window_words))
        merged = reduce(DataFrame.union, passes).groupBy(F.col("doc_id").alias("row")).agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
        found = rows.select("row", "doc_id").join(merged, "row")
    words = F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.stop - 1)))
    return found.select("doc_id", "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"), "item_ids")
