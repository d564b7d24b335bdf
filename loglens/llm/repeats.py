"""Passages that occur more than once in a corpus, found with suffix arrays.

A repeated passage is any string of at least ``min_bytes`` bytes that occurs
twice, in one text or in two. Sorting every suffix of a large corpus is out of
reach, so the work is narrowed first, without losing a repeat:

1. Every window of ``min_bytes`` bytes has an anchor: the piece of
   ``anchor_bytes`` bytes with the smallest hash in it. Equal windows have equal
   anchors at equal places. Neighbouring windows share an anchor, so a text
   becomes a few *runs* of windows, one for each anchor.
2. Runs with equal anchors meet in one shuffle of short rows. A run whose whole
   content occurred before is a repeat as it stands. A run whose anchor no other
   run has holds no repeat. Both kinds, nearly all the text, are settled here.
3. What is left are the edges of repeated passages. For those, the text itself
   is fetched. An enhanced suffix array (sorted suffixes, common-prefix lengths,
   preceding bytes) is scanned with a stack for its common-prefix intervals, and
   the intervals with differing preceding bytes are the maximal repeats, each
   with all its occurrences.

A passage in very many different surroundings would put as many edges under one
anchor. Beyond ``EDGES_PER_ANCHOR`` they are cut into single windows, which meet by
the hash of their own bytes, as whole runs do in step 2. Windows that a task knows
already are settled before that, as one row for each stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.tables import written
from loglens.llm.textblocks import RangeHash, blocks, mixed, sliding_min

EDGES_PER_ANCHOR = 20_000
_RUNS_REMEMBERED = 500_000
_PLACE_BITS = 20  # a settled copy's row holds the earlier start above so many bits for the number of windows
_EDGE_BLOCK_BYTES = 1 << 20

_RUNS = "anchor long, content long, doc_id long, start long, windows long"
_SETTLED = "doc_id long, start long, n_bytes long, first_doc_id long, first_start long, anchor long"
_REPEATS = "doc_id long, start long, n_bytes long, first_doc_id long, first_start long"


def _batch(schema: str, *columns) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def window_runs(data: np.ndarray, starts: np.ndarray, min_bytes: int, anchor_bytes: int):
    """Runs of windows with a common anchor: text, start, number, anchor and content hashes."""
    hashes = RangeHash(data)
    pieces = hashes.windows(anchor_bytes)
    place = np.uint64(0xFFFFFFFF)  # the upper half ranks, the lower half is the position: ties go left
    ranked = (pieces & ~place) | np.arange(len(pieces), dtype=np.uint64)
    anchor = (sliding_min(ranked, min_bytes - anchor_bytes + 1) & place).astype(np.int64)
    for end in starts[1:]:  # windows that reach the separator belong to no text
        anchor[max(0, end - min_bytes) : end] = -1
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
    stop = np.append(first[1:], len(anchor))
    inside = anchor[first] >= 0
    first, stop = first[inside], stop[inside]
    text = np.searchsorted(starts, first, "right") - 1
    return text, first - starts[text], stop - first, pieces[anchor[first]], hashes(first, stop + min_bytes - 1)


class _Known:
    """Runs that a task has met more than once, with their earliest place so far.

    Their further copies are settled before the shuffle, so that a passage found
    in a large part of all texts sends few rows to the task of its anchor.
    """

    def __init__(self):
        self.key, self.doc, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def later_copies(self, key: np.ndarray, doc: np.ndarray, start: np.ndarray):
        """Indices of runs with an earlier copy, and the place of that copy."""
        order = np.lexsort((start, doc, key))
        k, d, s = key[order], doc[order], start[order]
        new = np.append(True, k[1:] != k[:-1])[: len(k)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(k)), 0))
        of_doc, of_start = d[first], s[first]
        if len(self.key) and len(k):
            at = np.minimum(np.searchsorted(self.key, k), len(self.key) - 1)
            older = (self.key[at] == k) & ((self.doc[at] < of_doc) | ((self.doc[at] == of_doc) & (self.start[at] < of_start)))
            of_doc, of_start = np.where(older, self.doc[at], of_doc), np.where(older, self.start[at], of_start)
        more = np.unique(first[~new])
        if len(more) and len(self.key) < _RUNS_REMEMBERED:
            more = more[~np.isin(k[more], self.key)]
            rank = np.argsort(keys := np.append(self.key, k[more]))
            self.key, self.doc, self.start = keys[rank], np.append(self.doc, d[more])[rank], np.append(self.start, s[more])[rank]
        copy = (of_doc != d) | (of_start != s)
        return order[copy], of_doc[copy], of_start[copy]


def _runs_of_texts(min_bytes: int, anchor_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known()
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, data, starts in blocks(batch.column(1)):
                if len(data) <= min_bytes:
                    continue
                text, start, n, anchor, content = window_runs(data, starts, min_bytes, anchor_bytes)
                doc, anchor, content = ids[row + text], anchor.view(np.int64), content.view(np.int64)
                again, of_doc, of_start = known.later_copies(mixed(anchor.view(np.uint64) ^ mixed(content.view(np.uint64))), doc, start)
                spread = anchor[again] + doc[again] * 0x9E3779B1  # a settled copy need not meet its like
                anchor[again], content[again], n[again] = spread, of_doc, -((of_start << _PLACE_BITS) | n[again])
                yield _batch(_RUNS, anchor, content, doc, start, n)

    return run


def _windows_of_edges(min_bytes: int):
    """Single windows of edges as runs; stretches with an earlier copy in the task are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known()
        for batch in batches:
            anchors, ids, begins = (np.asarray(batch.column(i)) for i in range(3))
            for row, data, starts in blocks(batch.column(3)):
                if len(data) <= min_bytes:
                    continue
                window = RangeHash(data).windows(min_bytes)
                at = np.arange(len(window))
                text = np.searchsorted(starts, at, "right") - 1
                inside = at + min_bytes < starts[np.minimum(text + 1, len(starts) - 1)]
                window, at, text = window[inside], at[inside], text[inside]
                anchor, doc, start = anchors[row + text], ids[row + text], begins[row + text] + at - starts[text]
                again, of_doc, of_start = known.later_copies(mixed(window ^ mixed(anchor.view(np.uint64))), doc, start)
                alone = np.ones(len(window), bool)
                alone[again] = False
                yield _batch(_RUNS, window[alone].view(np.int64), anchor[alone], doc[alone], start[alone], np.ones(int(alone.sum()), np.int64))
                if len(again):
                    rank = np.argsort(again)
                    again, of_doc, of_start = again[rank], of_doc[rank], of_start[rank]
                    goes_on = (np.diff(at[again]) == 1) & (np.diff(of_doc) == 0) & (np.diff(of_start) == 1)
                    first = np.flatnonzero(np.append(True, ~goes_on))
                    n, kept = np.diff(np.append(first, len(again))), again[first]
                    spread = window[kept].view(np.int64) + doc[kept] * 0x9E3779B1
                    yield _batch(_RUNS, spread, of_doc[first], doc[kept], start[kept], -((of_start[first] << _PLACE_BITS) | n))

    return run


def _settle(min_bytes: int):
    """Runs sorted by anchor, content and position: repeats, and (with an anchor) edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)  # the latest first run of its content
        for batch in batches:
            rows = np.array([np.asarray(c) for c in batch.columns], dtype=np.int64)
            copies = rows[:, rows[4] < 0]
            if copies.shape[1]:
                n, of_start = -copies[4] & ((1 << _PLACE_BITS) - 1), -copies[4] >> _PLACE_BITS
                yield _batch(_SETTLED, copies[2], copies[3], n + min_bytes - 1, copies[1], of_start, pa.nulls(len(n), pa.int64()))
            rows = np.concatenate((held, rows[:, rows[4] > 0]), axis=1)
            if not rows.shape[1]:
                continue
            anchor, content, doc, start, n = rows
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            if held.shape[1]:
                new_anchor[0] = held_is_new
            new = new_anchor | np.append(True, content[1:] != content[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            again = ~new & ((doc != doc[first]) | (start != start[first]))
            if again.any():
                of = first[again]
                yield _batch(_SETTLED, doc[again], start[again], n[again] + min_bytes - 1, doc[of], start[of], pa.nulls(int(again.sum()), pa.int64()))
            firsts = np.flatnonzero(new)
            meets = np.append(~new_anchor[firsts[1:]], False) | ~new_anchor[firsts]
            edges = firsts[:-1][meets[:-1]]
            if len(edges):
                yield _batch(_SETTLED, doc[edges], start[edges], n[edges], doc[edges], start[edges], anchor[edges])
            held, held_is_new = rows[:, firsts[-1:]], bool(new_anchor[firsts[-1]])
        if held.shape[1] and not held_is_new:
            yield _batch(_SETTLED, held[2], held[3], held[4], held[2], held[3], held[0])

    return run


def common_prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of a suffix array whose suffixes share at least ``least`` bytes.

    ``common[i]`` is the length shared by the sorted suffixes ``i - 1`` and ``i``.
    Yields ``(shared length, first index, last index)``, inner intervals first.
    """
    open_at: list[tuple[int, int]] = []
    for i in range(1, len(common) + 1):
        shared, left = common[i] if i < len(common) else 0, i - 1
        while open_at and shared < open_at[-1][0]:
            length, left = open_at.pop()
            yield length, left, i - 1
        if shared >= least and (not open_at or shared > open_at[-1][0]):
            open_at.append((shared, left))


def maximal_repeats(texts: list[bytes], min_bytes: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of at least ``min_bytes`` bytes: its length and all ``(text, start)``.

    A repeat is maximal if its occurrences are not all followed by the same byte,
    nor all preceded by the same byte.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < min_bytes:
        return
    whole = RangeHash(data).windows(min_bytes)
    owner = np.searchsorted(ends, np.arange(len(whole)), "right")
    inside = np.arange(len(whole)) + min_bytes <= ends[owner]
    _, kind, count = np.unique(whole[inside], return_inverse=True, return_counts=True)
    suffixes = np.flatnonzero(inside)[count[kind] > 1]
    if not len(suffixes):
        return
    buffer, end = data.tobytes(), ends[owner[suffixes]].tolist()
    rank = sorted(range(len(suffixes)), key=lambda i: buffer[suffixes[i] : end[i]])
    order = suffixes[rank]
    room = ends[owner[order]] - order
    common, open_pairs = np.zeros(len(order), np.int64), np.arange(1, len(order))
    while len(open_pairs):  # compare neighbours byte by byte until each pair differs or ends
        at = common[open_pairs]
        going = at < np.minimum(room[open_pairs], room[open_pairs - 1])
        open_pairs, at = open_pairs[going], at[going]
        same = data[order[open_pairs] + at] == data[order[open_pairs - 1] + at]
        open_pairs = open_pairs[same]
        common[open_pairs] += 1
    begins = ends - [len(t) for t in texts]
    at_start = order == begins[owner[order]]
    before = np.where(at_start, 256 + np.arange(len(order)), data[order - 1])
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))
    for length, left, right in common_prefix_intervals(common.tolist(), min_bytes):
        if changes[right] > changes[left]:
            where = np.sort(order[left : right + 1])
            text = owner[where]
            yield length, list(zip(text.tolist(), (where - begins[text]).tolist()))


def _scan_edges(min_bytes: int):
    """Edges sorted by key and position: the later occurrences of every maximal repeat."""

    def repeats(rows: list[tuple]) -> tuple[pa.RecordBatch | None, set[int]]:
        found, owners = {}, set(range(len(rows)))
        for length, places in maximal_repeats([r[3] for r in rows], min_bytes):
            text, start = places[0]
            for t, s in places[1:]:
                if rows[t][1:3] != rows[text][1:3]:
                    found[t, s] = max(found.get((t, s), (0,)), (length, text, start))
        copied = dict.fromkeys((t for t, _ in found), 0)
        for t, s in sorted(found):
            if s <= copied[t]:
                copied[t] = max(copied[t], s + found[t, s][0] - min_bytes + 1)
        for t, n in copied.items():
            if n >= len(rows[t][3]) - min_bytes + 1:
                owners.discard(t)  # every window of it has an earlier copy
        if not found:
            return None, owners
        out = [(rows[t][1], rows[t][2] + s, n, rows[a][1], rows[a][2] + b) for (t, s), (n, a, b) in found.items()]
        return _batch(_REPEATS, *zip(*out)), owners

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = carried = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > max(_EDGE_BLOCK_BYTES, carried):  # what is carried on is sorted again only with as much new text
                    out, owners = repeats(rows)
                    if out:
                        yield out
                    rows = [r for i, r in enumerate(rows) if i in owners and r[0] == row[0]]
                    size, carried = 0, sum(len(r[3]) for r in rows)
                rows.append(row)
                size += len(row[3])
        out, _ = repeats(rows)
        if out:
            yield out

    return run


def _met(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Runs brought together by anchor: repeats, and (with an anchor) edges."""
    by_anchor = runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
    return by_anchor.mapInArrow(_settle(min_bytes), _SETTLED)


def repeated_passages(docs: DataFrame, min_bytes: int = 100, anchor_bytes: int = 40) -> DataFrame:
    """Later occurrences of every passage of at least ``min_bytes`` UTF-8 bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, start, n_bytes, first_doc_id, first_start``: the bytes at ``start``
    also occur at the first position, which is earlier by document id, then by
    start. All bytes that an earlier copy covers lie in some row, and no others.
    Long repeats come in several rows, which may overlap or repeat each other.

    Null and short texts have no passages. Rows without an id are not searched.
    Rows that share an id count as one place, so they do not repeat each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    runs = texts.mapInArrow(_runs_of_texts(min_bytes, anchor_bytes), _RUNS)
    settled = written(_met(runs, min_bytes), "runs")

    edges = settled.where("anchor IS NOT NULL")
    crowded = edges.groupBy("anchor").count().where(F.col("count") > EDGES_PER_ANCHOR).select("anchor", F.lit(True).alias("crowded"))
    edges = edges.select("anchor", "doc_id", "start", F.col("n_bytes").alias("windows")).join(crowded, "anchor", "left")
    body = F.col("text").cast("binary")
    edges = edges.join(texts, "doc_id").select(
        "anchor", "doc_id", "start", "windows", "crowded",
        F.expr(f"substring(cast(text AS binary), int(start) + 1, int(windows) + {min_bytes - 1})").alias("body"),
    )
    together = edges.where("crowded IS NULL").select("anchor", "doc_id", "start", "body")
    by_key = together.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    windows = edges.where("crowded").select("anchor", "doc_id", "start", "body").mapInArrow(_windows_of_edges(min_bytes), _RUNS)
    whole = settled.unionByName(_met(windows, min_bytes)).where("anchor IS NULL").drop("anchor")
    return whole.unionByName(by_key.mapInArrow(_scan_edges(min_bytes), _REPEATS))


def _cut(whole_characters: bool):
    """Removes repeated stretches; ``whole_characters`` leaves text without the remains of characters that were cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, rows in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
                body, out, at, gone, n = (text or "").encode(), [], 0, 0, 0
                for start, end in sorted((r["start"], r["start"] + r["n_bytes"]) for r in rows or ()):
                    end = min(end, len(body))
                    if end <= at and n:
                        continue
                    if start > at or not n:
                        out.append(body[at:start])
                        n += 1
                    gone += end - max(start, at)
                    at = end
                out.append(body[at:])
                kept.append("".join(part.decode(errors="ignore") for part in out) if whole_characters else b"".join(out))
                removed.append(gone)
                spans.append(n)
            batch = batch.drop_columns(["repeats"])
            for name, values, kind in (("kept", kept, pa.string() if whole_characters else pa.binary()), ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64())):
                batch = batch.append_column(name, pa.array(values, kind))
            yield batch

    return run


def without_repeats(docs: DataFrame, min_bytes: int = 100, carry: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """``doc_id, text`` with ``kept`` (the bytes left), ``n_removed`` and ``n_spans``.

    Each byte that lies in a passage of ``min_bytes`` bytes with an earlier
    occurrence is removed; ``n_spans`` counts the maximal removed stretches. Rows
    and their number stay as they are; null text leaves no bytes. Columns named in
    ``carry`` come along. With ``whole_characters``, ``kept`` is text, and where a cut
    went through a character, its remains go, too.
    """
    repeats = repeated_passages(docs, min_bytes)
    by_doc = repeats.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct("start", "n_bytes")).alias("repeats"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry)
    joined = texts.join(by_doc, F.col("doc_id") == F.col("_of"), "left").drop("_of")
    schema = StructType(texts.schema.fields).add("kept", "string" if whole_characters else "binary").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(_cut(whole_characters), schema)
