"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability in a language is the sum over all ways to cut it into pieces,
which a forward pass adds up position by position. A text's score is the product
over its words, times the language's share of the training texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.pieces import ALONE, Encoder, Vocabulary, _code_points, by_length, text_groups

TRAINING_TEXTS = 20_000
_LETTER = re.compile(r"[^\W\d_]")
_UNKNOWN = -25.0  # log-probability of a character without a piece, in any language
_WORDS_REMEMBERED = 400_000


def _has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as "²" are word characters, but no letters."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def _long_word_score(word: str, vocabulary: Vocabulary, logs: np.ndarray) -> np.ndarray:
    """As :func:`word_scores`, for one long word.

    Probabilities themselves are summed, which takes one product a place. They are scaled
    every few places, each language by itself, so that none gets too small.
    """
    ending = vocabulary.endings(_code_points([word]))
    longest, chances = ending.shape[1], np.exp(np.vstack([logs, np.full(logs.shape[1], -np.inf)]))
    held, scale = np.zeros((longest, logs.shape[1])), np.zeros(logs.shape[1])
    held[-1] = 1
    for start in range(0, len(word), 4096):
        pieces = chances[ending[start : start + 4096]]
        total = np.concatenate([held, np.zeros((len(pieces), logs.shape[1]))])
        for i, own in enumerate(pieces):
            np.einsum("nl,nl->l", own, total[i : i + longest], out=total[i + longest])
            if i % 8 == 7:
                recent = total[i + 1 : i + 1 + longest]
                largest = recent.max(axis=0)
                recent /= largest
                scale += np.log(largest)
        held = total[-longest:]
    return scale + np.log(held[-1])


def word_scores(words: list[str], vocabulary: Vocabulary, logs: np.ndarray) -> np.ndarray:
    """Log-probability of each word (all of one length) in each language.

    ``logs`` has a row for each piece and a last row for unknown characters.
    """
    if len(words[0]) > ALONE:
        return np.array([_long_word_score(word, vocabulary, logs) for word in words])
    points = _code_points(words)
    count, width = points.shape
    nothing = np.full((count, logs.shape[1]), -np.inf)
    total = [np.zeros_like(nothing)]
    spans = {n: ids.T.copy() for n, ids in vocabulary.spans(points)}
    for end in range(1, width + 1):
        sums = nothing.copy()
        for n in range(1, min(end, len(spans)) + 1):
            ids = spans[n][end - n]
            has = np.arange(count) if n == 1 else np.flatnonzero(ids >= 0)
            if len(has):
                sums[has] = np.logaddexp(sums[has], total[end - n][has] + logs[ids[has]])
        total.append(sums)
    return total[-1]


def _piece_counts(texts: DataFrame, vocabulary) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = Encoder(vocabulary.value), {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for row, group in text_groups(batch.column(1)):
                for lang, ids in zip(langs[row:], encoder(group)):
                    own = counts.setdefault(lang, np.zeros(vocabulary.value.size + 1, np.int64))
                    own[:-1] += np.bincount(ids, minlength=len(own) - 1)
                    own[-1] += 1
        for lang, own in counts.items():
            piece = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(piece)), pa.array(piece), pa.array(own[piece])], ["lang", "piece", "n"])

    return texts.mapInArrow(run, "lang string, piece long, n long")


def fit(labelled: DataFrame, vocabulary, max_texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-probabilities of their pieces and log-shares of their texts.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or language
    are ignored. At most about ``max_texts`` rows, those of smallest id hash, are used.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = usable.select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(max_texts)
    last = chosen.agg(F.max("h")).first()[0]
    if last is None:
        return [], np.zeros((vocabulary.value.size + 1, 0)), np.zeros(0)
    counted = _piece_counts(usable.where(F.xxhash64("doc_id") <= last).select("lang", "text"), vocabulary)
    rows = counted.groupBy("lang", "piece").agg(F.sum("n")).collect()
    langs = sorted({r[0] for r in rows})
    counts = np.zeros((vocabulary.value.size + 1, len(langs)))
    for lang, piece, n in rows:
        counts[piece, langs.index(lang)] = n
    shares = np.log(counts[-1] / counts[-1].sum())
    counts = counts[:-1] + 0.5
    logs = np.vstack([np.log(counts / counts.sum(axis=0)), np.full(len(langs), _UNKNOWN)])
    return langs, logs, shares


def predict(docs: DataFrame, vocabulary, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its ``text`` alone.

    ``score`` is the probability of the predicted language given the text. A text
    that is null or has no letters is ``und`` with score 0, as is every text if no
    language was learned. Between equal languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs, shares = shared.value
        known: dict[str, int] = {}
        table = np.zeros((0, len(langs)))
        for batch in batches:
            for row, texts in text_groups(batch.column(1)):
                split = [vocabulary.value.words(t) if langs and t and _has_letter(t) else [] for t in texts]
                if len(known) > _WORDS_REMEMBERED:
                    known, table = {}, table[:0]
                new = []
                for group in by_length({w for words in split for w in words if w not in known}):
                    known.update(zip(group, range(len(known), len(known) + len(group))))
                    new.append(word_scores(group, vocabulary.value, logs))
                table = np.concatenate([table, *new])
                names, scores = [], []
                for words in split:
                    if not words:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    total = table[[known[w] for w in words]].sum(axis=0) + shares
                    best = int(total.argmax())
                    names.append(langs[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identified(docs: DataFrame, model_file: str, held_out, max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Learn from the rows of ``docs`` where ``held_out`` is false, and predict all of them.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``held_out`` is a column over them.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    return predict(docs, vocabulary, fit(docs.where(~held_out).select("doc_id", "text", "lang"), vocabulary, max_texts))
