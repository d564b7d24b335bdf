"""License notices in documents, ranked by conditional compression and confirmed word by word.

Where a text speaks of licenses, a small block of it is compressed with the notice of each
known license as zstandard dictionary. The license whose notice saves most is the likeliest.
From there down, each counts if the block has its exact name and version, outside the names
of likelier ones. A text that begins like the terms of a license is ranked by the terms in
the same way, and counts if no word of them is missing, however its lines are wrapped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SPDX identifier and the license's name as notices spell it.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-3.0": "CC BY-SA 3.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "Eclipse Public License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
NOTICES = {key: f"Licensed under the {name}. Released under the {name}. This work is licensed under the {name}." for key, name in NAMES.items()}
# The terms that tell licenses apart, without the names that users fill in.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_GNU = (
    "free software you can redistribute it and/or modify it under the terms of the GNU {} License as published by the "
    "Free Software Foundation either version {} of the License"
)
TERMS = {
    "AGPL-3.0": _GNU.format("Affero General Public", "3"),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + " Neither the name of nor the names of contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    "GPL-2.0": _GNU.format("General Public", "2"),
    "GPL-3.0": _GNU.format("General Public", "3"),
    "ISC": "Permission to use, copy, modify, distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": _GNU.format("Lesser General Public", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public", "3"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the Software.",
}
_FILLED_IN = 60  # words that may stand between two words of the terms, such as the names of authors
_TERMS_CHARS = 2_500  # characters by which terms are ranked
_BLOCK = 300  # characters of a block, without those that are weighed on either side
_AROUND = 200  # characters of a long line that are weighed on either side of a name
_SPEAKS = r"(?i)licen[sc]|released under|creative commons|(distributed|available)[^A-Za-z0-9]+under|GPL|\bMPL|\bCC0|\bCC[^A-Za-z0-9]+(BY|attribution)|\bBSD|apache-2"
_BEGINS = "(?i)" + "|".join(
    words.replace(" ", "[^A-Za-z0-9]+") for words in ("permission is hereby granted", "permission to use copy", "redistribution and use in", "free software you can")
)
_FOUND = "doc_id long, line_no int, license string, saved double, other_words array<string>"
# What may stand between two words of a name: anything but letters and digits, with one line break at most.
_GAP = r"(?:(?![A-Za-z0-9])[^A-Za-z0-9\n]*(?:\n[^A-Za-z0-9\n]*)?)"


_WORD = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _wording(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?ai)(?<![a-z0-9])(?<![0-9]\.)(?:{words.replace(' ', _GAP)})(?![a-z0-9]|\.[0-9])")


def _version(number: str) -> str:
    """Ways to write a version; one that ends in .0 may be short if it is marked as a version."""
    short = number.removesuffix(".0")
    return f"(?:(?:version |ver |v |v)?{re.escape(number)}|(?:version |ver |v |v){re.escape(short)})"


def _gnu(kind: str, letter: str, number: str) -> list[str]:
    name = f"(?:gnu )?{kind} general public licen[cs]e" if kind else "gnu general public licen[cs]e"
    version, short = _version(number), re.escape(number.removesuffix(".0"))
    return [
        f"{name}(?: {letter}gpl)?(?: as published by the free software foundation)? {version}",
        f"version (?:{re.escape(number)}|{short}) of the {name}",
        rf"(?<!lesser\W)(?<!affero\W)(?:gnu )?{letter}gpl(?: )?(?:{version}|{short})",
        *([f"(?:gnu )?{kind} gpl {version}"] if kind else []),
    ]


def _creative_commons(code: str, number: str = "4.0") -> list[str]:
    full = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
    parts, version = code.lower().split("-"), _version(number)
    return [
        f"(?:cc|creative commons) {' '.join(parts)} {version}",
        rf"creativecommons\.org licenses {' '.join(parts)} {re.escape(number)}",
        f"(?:cc|creative commons) {' '.join(full[p] for p in parts)}(?: international)?(?: public)?(?: licen[cs]e)? {version}",
    ]


def _bsd(number: str, word: str, others: str) -> list[str]:
    clauses = f"(?:{number}|{word}) clause"
    return [rf"bsd {clauses}(?!-(?!licen)[a-z])", f"{clauses} bsd", f"(?:{others}) bsd licen[cs]e"]


# How notices write each license's name, besides NAMES and SPDX tags; a space is any gap between words.
_GRANTED = "(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?"
SPELLINGS = {
    "AGPL-3.0": _gnu("affero", "a", "3.0"),
    "Apache-2.0": [
        f"apache (?:software |public )?licen[cs]e {_version('2.0')}",
        f"apache {_version('2.0')} licen[cs]ed?",
        f"{_GRANTED}apache {_version('2.0')}",
        r"apache-2\.0",
    ],
    "BSD-2-Clause": _bsd("2", "two", "simplified"),
    "BSD-3-Clause": _bsd("3", "three", "new|modified|revised"),
    **{f"CC-{code}-4.0": _creative_commons(code) for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")},
    "CC-BY-SA-3.0": _creative_commons("BY-SA", "3.0"),
    "BSL-1.0": [f"boost (?:software )?licen[cs]e {_version('1.0')}"],
    "EPL-2.0": [f"eclipse public licen[cs]e(?: epl)? {_version('2.0')}", f"epl {_version('2.0')}"],
    "CC0-1.0": [f"cc0 {_version('1.0')}", f"creative commons (?:zero|cc0) {_version('1.0')}"],
    "GPL-2.0": _gnu("", "", "2.0"),
    "GPL-3.0": _gnu("", "", "3.0"),
    "ISC": ["isc licen[cs]ed?", f"{_GRANTED}isc"],
    "LGPL-2.1": _gnu("lesser", "l", "2.1"),
    "LGPL-3.0": _gnu("lesser", "l", "3.0"),
    "MIT": ["mit (?:x11 )?licen[cs]ed?", rf"{_GRANTED}mit(?!-[0-9])"],
    "MPL-2.0": [f"mozilla public licen[cs]e(?: mpl)? {_version('2.0')}", f"mpl {_version('2.0')}"],
}
WORDINGS = {key: _wording("|".join([*SPELLINGS[key], " ".join(map(re.escape, _words(name)))])) for key, name in NAMES.items()}
# Words of which each spelling has at least one; a text without them needs no closer look.
_MARKS = {
    "AGPL": ("affero", "agpl"), "Apache": ("apache",), "BSD": ("bsd",), "BSL": ("boost",), "CC": ("cc by", "cc attribution", "creative commons", "creativecommons"), "EPL": ("epl", "eclipse"), "CC0": ("cc0", "creative commons"),
    "GPL": ("gpl", "gnu general"), "ISC": ("isc lic", "under isc", "the isc"), "LGPL": ("lesser", "lgpl"),
    "MIT": ("mit lic", "mit x11", "under mit", "the mit"), "MPL": (" mpl", "mozilla"),
}
# An SPDX tag with the licenses that it joins, and what stands between a name and its short form.
_ID = r"\(*[A-Za-z0-9.+-]+\)*"
_TAG = re.compile(rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
_BRACKET = re.compile(r"(?i)(?: (?:international|universal|public|licen[cs]e))*[\"' ]*\([\"' ]*")
_IDS = {key.lower(): key for key in NAMES}


def _tagged(text: str) -> Iterator[tuple[int, int, str]]:
    for tag in _TAG.finditer(text):
        for part in re.finditer(r"[A-Za-z0-9.+-]+", tag[1]):
            key = _IDS.get(re.sub(r"(-only|-or-later|\+|\.)$", "", part[0].lower()))
            if key:
                yield tag.start(1) + part.start(), tag.start(1) + part.end(), key


def _surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """What stands before and after a name in its line; of a long line, the nearest whole words."""
    before = text[text.rfind("\n", 0, start) + 1 : start]
    after = text[end:].partition("\n")[0]
    if len(before) > _AROUND:
        before = before[-_AROUND:].partition(" ")[2]
    if len(after) > _AROUND:
        after = after[:_AROUND].rpartition(" ")[0]
    return before, after


def confirmed_terms(text: str, start: int, terms: str) -> tuple[int, list[str]] | None:
    """Where the terms end that begin at ``start``, and the words put in between them.

    None if a word of the terms is missing, or more than ``_FILLED_IN`` stand between two.
    """
    wanted, known, other, extra = _words(terms), 0, [], []
    for word in _WORD.finditer(text, start):
        if word[0].lower() != wanted[known]:
            extra.append(word[0].lower())
            if not known or len(extra) > _FILLED_IN:
                return None
            continue
        known, other, extra = known + 1, other + extra, []
        if known == len(wanted):
            return word.end(), other
    return None


class Scanner:
    """Finds the license notices and license texts in a document."""

    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices, self.terms = ({k: self._given(t) for k, t in known.items()} for known in (NOTICES, TERMS))

    @staticmethod
    def _given(text: str) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=known)

    def _saved(self, text: str, given: zstandard.ZstdCompressor) -> float:
        return max(0.0, 1 - len(given.compress(text.encode())) / len(self.plain.compress(text.encode())))

    @staticmethod
    def _ranked(text: str, templates: dict[str, zstandard.ZstdCompressor]) -> list[str]:
        """The licenses whose templates shorten ``text`` most, first."""
        data = text.encode()
        return sorted(templates, key=lambda key: len(templates[key].compress(data)))

    def names(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and license of every name in ``text``, in order.

        A name and its short form in brackets are one. Where names overlap, the license
        counts that explains the block best.
        """
        tags = list(_tagged(text))
        found: list[tuple[int, int, str]] = []
        for block in dict.fromkeys(m.start() // _BLOCK * _BLOCK for m in re.finditer(_SPEAKS, text)):
            first, last = max(0, block - _AROUND), block + _BLOCK + _AROUND
            around = text[first:last]
            said = " " + " ".join(_words(around))
            near = {key for key in WORDINGS if any(mark in said for mark in _MARKS[key.partition("-")[0]])}
            near.update(key for start, _, key in tags if first <= start < last)
            if not near:
                continue
            for key in self._ranked(around, self.notices):
                if key in near:
                    spelt = [m.span() for m in WORDINGS[key].finditer(text, first, last)]
                    for start, end in [*spelt, *[t[:2] for t in tags if t[2] == key and first <= t[0] < last]]:
                        if not any(a < end and start < b for a, b, _ in found[-50:]):
                            found.append((start, end, key))
        kept: list[tuple[int, int, str]] = []
        for start, end, key in sorted(found):
            if kept and key == kept[-1][2] and _BRACKET.fullmatch(text, kept[-1][1], start):
                kept[-1] = (kept[-1][0], end, key)
            else:
                kept.append((start, end, key))
        return kept

    def _license_of(self, text: str, start: int) -> tuple[str, float, list[str]] | None:
        """The license whose terms begin at ``start``; of several, the one with the longest terms."""
        best = None
        for key in self._ranked(text[start : start + _TERMS_CHARS], self.terms):
            fits = confirmed_terms(text, start, TERMS[key])
            if fits and (best is None or len(TERMS[key]) > len(TERMS[best[0]])):
                best = key, self._saved(text[start : fits[0]], self.terms[key]), fits[1]
        return best

    def __call__(self, text: str) -> list[tuple[int, str, float, list[str]]]:
        """Line, license, share of bytes saved and other words of all that is found."""
        rows = []
        for start, end, key in self.names(text):
            before, after = _surroundings(text, start, end)
            saved = self._saved(before + text[start:end] + after, self.notices[key])
            rows.append((start, key, saved, _words(before) + _words(after)))
        for begins in re.finditer(_BEGINS, text):
            if found := self._license_of(text, begins.start()):
                rows.append((begins.start(), *found))
        rows.sort(key=lambda row: row[0])
        line, at, numbered = 0, 0, []
        for start, *found in rows:
            line, at = line + text.count("\n", at, start), start
            numbered.append((line, *found))
        return numbered


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, license, saved, other_words`` for every license notice or text.

    ``docs`` has ``doc_id`` and ``text``. Lines are counted from 0; for a name or the text
    of a license that spans lines, it is the line where it begins. ``saved`` is the share
    of the compressed words that knowing the license saves, and ``other_words`` are the
    words of the line besides its name (of a long line, those near it), or put in between
    its terms. Null and empty texts have no notices.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner()
        for batch in batches:
            rows = [(doc, *found) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) for found in scan(text)]
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string())]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _FOUND.split(", ")])

    speaking = docs.where(F.col("text").rlike(f"{_SPEAKS}|{_BEGINS}"))
    return speaking.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)
