"""SentencePiece encoding and decoding of whole texts in Arrow tasks.

A text is cut into words where a space follows another character, since no piece
reaches across. Words of equal length are laid side by side and advance together:
all their substrings are hashed and looked up among the sorted hashes of the
pieces, and a Viterbi pass keeps the best score and the last piece's length for
every position. A task remembers the words it has segmented. Long words, such as
Chinese sentences, are first cut between characters that are neighbours in no piece,
where every segmentation has a boundary anyway.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.textblocks import mixed

SPACE = "▁"  # stands for a space inside pieces
_TYPED_SPACE = "\udfff"  # a U+2581 of the text itself; UTF-8 text can't hold this code point
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS_REMEMBERED = 400_000
_WORDS_AT_ONCE = 20_000
_LONG_WORD = 24
ALONE = 1000  # longer words are segmented one at a time, so that their length costs little


class Vocabulary:
    """Pieces and scores of a SentencePiece model file with byte pieces."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        plain = [i for i in range(size) if not special[i]]
        self.size = size
        self.bytes = np.zeros(256, np.int32)
        self.spelled = [b""] * size  # what each piece stands for
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif not special[i]:
                self.spelled[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in plain):
            raise ValueError("a piece reaches across a space")
        keys = np.array([_text_key(model.id_to_piece(i)) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have one hash")
        points = [_code_points([model.id_to_piece(i)])[0] for i in plain]
        self.neighbours = np.unique(np.concatenate([_pairs(p) for p in points]))
        self.scores = np.array([model.get_score(i) for i in range(size)], np.float64)
        self.unknown = self.scores[self.ids].min() - 10.0  # for a character without a piece
        self.longest = max(len(model.id_to_piece(i)) for i in plain)

    def words(self, text: str) -> list[str]:
        """The words of a text, long ones cut where no piece reaches across."""
        words = words_of(text)
        if not words or max(map(len, words)) <= _LONG_WORD:
            return words
        return [part for word in words for part in (self._parts(word) if len(word) > _LONG_WORD else (word,))]

    def _parts(self, word: str) -> list[str]:
        met = _pairs(_code_points([word])[0])
        at = np.minimum(np.searchsorted(self.neighbours, met), len(self.neighbours) - 1)
        cuts = [0, *(np.flatnonzero(self.neighbours[at] != met) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def spans(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each piece length, the piece id at every start in every word, or -1."""
        width = points.shape[1]
        running = np.zeros_like(points)
        for n in range(1, min(self.longest, width) + 1):
            running = running[:, : width - n + 1] * _FACTOR + points[:, n - 1 :]
            probes = mixed(running + np.uint64(n))
            at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
            yield n, np.where(self.keys[at] == probes, self.ids[at], -1)


    def endings(self, points: np.ndarray) -> np.ndarray:
        """Ids of the pieces that end at each place of a single word, longest first.

        -1 stands for no piece, -2 in the last column for a character without one.
        """
        found = [np.concatenate([np.full(n - 1, -1, np.int32), ids[0]]) for n, ids in self.spans(points)]
        found[0][found[0] < 0] = -2
        return np.stack(found[::-1], axis=1)


def _code_points(words: list[str]) -> np.ndarray:
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).reshape(len(words), -1).astype(np.uint64) + np.uint64(1)


def _pairs(points: np.ndarray) -> np.ndarray:
    return points[:-1] << np.uint64(32) | points[1:]


def _text_key(text: str) -> int:
    running = np.zeros(1, np.uint64)
    for point in _code_points([text])[0]:
        running = running * _FACTOR + point
    return int(mixed(running + np.uint64(len(text)))[0])


def words_of(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; one space is put before the first."""
    return _WORD.findall(SPACE + text.replace(SPACE, _TYPED_SPACE).replace(" ", SPACE))


def by_length(words: Iterable[str]) -> Iterator[list[str]]:
    """Groups of words of one length, of bounded size."""
    groups = defaultdict(list)
    for word in words:
        groups[len(word)].append(word)
    for length, group in groups.items():
        step = max(1, _WORDS_AT_ONCE * 8 // length)
        for i in range(0, len(group), step):
            yield group[i : i + step]


def _traced(word: str, last: list[int], length: list[int], vocabulary: Vocabulary) -> np.ndarray:
    """Ids of a word's pieces, from the last piece and its length at every end."""
    end, out = len(word), []
    while end:
        if last[end] >= 0:
            out.append(last[end])
        else:
            character = SPACE if word[end - 1] == _TYPED_SPACE else " " if word[end - 1] == SPACE else word[end - 1]
            out += vocabulary.bytes[list(character.encode())][::-1].tolist()
        end -= length[end]
    return np.array(out[::-1], np.int32)


def _segmented_alone(word: str, vocabulary: Vocabulary) -> np.ndarray:
    """As :func:`segmented`, for one long word: only pieces that occur at a place are compared there."""
    ending = vocabulary.endings(_code_points([word]))
    longest, scores = ending.shape[1], [*vocabulary.scores.tolist(), vocabulary.unknown, -np.inf]
    best, last, length = [0.0], [0], [0]
    for start in range(0, len(word), _WORDS_AT_ONCE):
        part = ending[start : start + _WORDS_AT_ONCE]
        place, column = np.nonzero(part != -1)
        pieces = list(zip((longest - column).tolist(), part[place, column].tolist()))
        cuts = np.searchsorted(place, np.arange(len(part) + 1)).tolist()
        for end, (a, b) in enumerate(zip(cuts, cuts[1:]), start + 1):
            top = -np.inf
            for n, piece in pieces[a:b]:
                total = scores[piece] + best[end - n]
                if total > top:
                    top, steps, chosen = total, n, piece
            best.append(top)
            last.append(chosen)
            length.append(steps)
    return _traced(word, last, length, vocabulary)


def segmented(words: list[str], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Piece ids of the best segmentation of each word; all words have one length."""
    if len(words[0]) > ALONE:
        yield from (_segmented_alone(word, vocabulary) for word in words)
        return
    points = _code_points(words)
    count, width = points.shape
    longest = min(vocabulary.longest, width)
    ending = np.full((width + 1, longest, count), -1, np.int32)  # ids of the pieces that end at a position, longest first
    for n, ids in vocabulary.spans(points):
        ending[n:, longest - n] = ids.T
    single = ending[:, -1]
    single[single < 0] = -2
    scores = np.append(vocabulary.scores, [vocabulary.unknown, -np.inf])  # for -2, an unknown character, and -1, no piece
    best, every = np.zeros((width + 1, count)), np.arange(count)
    length, last = np.zeros((width + 1, count), np.int32), np.zeros((width + 1, count), np.int32)
    for end in range(1, width + 1):
        reach = min(end, longest)
        ids = ending[end, longest - reach :]
        total = scores[ids] + best[end - reach : end]
        choice = total.argmax(axis=0)
        best[end], length[end], last[end] = total[choice, every], reach - choice, ids[choice, every]
    for word, pieces, steps in zip(words, last.T.tolist(), length.T.tolist()):
        yield _traced(word, pieces, steps, vocabulary)


class Encoder:
    """Encodes texts, remembering segmented words up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.vocabulary.words(t) if t else [] for t in texts]
        if len(self.known) > _WORDS_REMEMBERED:
            self.known.clear()
        for group in by_length({w for words in split for w in words if w not in self.known}):
            for word, ids in zip(group, segmented(group, self.vocabulary)):
                self.known[word] = ids.tobytes()
        return [np.frombuffer(b"".join([self.known[w] for w in words]), np.int32) for words in split]


def decoded(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that ``ids`` encode, without the space put before it."""
    return b"".join([vocabulary.spelled[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def text_groups(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of rows with about ``limit`` characters, as ``(first row, texts)``."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py()
        if group and size + len(text or "") > limit:
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield first, group


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, piece_ids`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    Scores are taken as log-probabilities, and the segmentation with the largest sum
    wins; between equals, the one with the longer last piece. Characters without a
    piece become the pieces of their UTF-8 bytes, so every text decodes to itself.
    Null and empty texts have no pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for row, texts in text_groups(batch.column(1)):
                found = encoder(texts)
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), ids], ["doc_id", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece_ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``piece_ids`` (null for null)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    kept = encoded.select([c for c in encoded.columns if c != "decoded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("piece_ids")
            texts = [decoded(r.values.to_numpy(zero_copy_only=False), vocabulary.value) if r.is_valid else None for r in rows]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return kept.mapInArrow(run, kept.withColumn("decoded", F.lit("").cast("string")).schema)
