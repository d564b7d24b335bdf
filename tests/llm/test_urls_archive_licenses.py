"""URL rules, the web archive and license notices against plain Python."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import textwrap

import pytest

from loglens.llm import archive, licenses, urls
from loglens.session import fresh_dir

RULES = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/")]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


@pytest.mark.parametrize("per_file", [urls.RULES_PER_FILE, 1])
def test_url_verdicts(spark, monkeypatch, per_file):
    monkeypatch.setattr(urls, "RULES_PER_FILE", per_file)
    given = [
        None, "", "nothing", "http://", "http://A.Example.NET/en/x?y#z", "https://example.net/de/", "https://badexample.net/en/", "http://net/", "http://net",
        "http://x.org/fr/1", "http://x.org/fr", "ftp://example.com/de/?a", "http://example.com/en/de/", "http://u@h.net:80/", "a://b.org?x://c.net/", "http://net./", "http://x.net#/en/", "http://" + "a." * 50_000 + "net/",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(given)], "page_id long, url string, host string")
    out = {r.page_id: tuple(r)[1:] for r in urls.judged(pages, RULES).collect()}
    assert out == {i: plain_verdict(u) for i, u in enumerate(given)}
    assert {r.verdict for r in urls.judged(pages, []).collect()} == {"allow"}
    assert urls.judged(pages.where("false"), RULES).count() == 0


def test_archive_round_trip(spark):
    texts = ["a", "b", "a", None, "", "é" * 50, "é" * 50, "a"]
    pages = [(10 - i, f"http://x/{i}\r\nWARC-Type: odd" if i else None, t, "x") for i, t in enumerate(texts)]
    path = fresh_dir(spark, "archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    said = {r.page_id: tuple(r)[1:] for r in archive.read_headers(spark, path).collect()}
    records = {r.page_id: bytes(r.record) for r in archive.read_records(spark, path).collect()}
    for page, _, html, _ in pages:
        body = (html or "").encode()
        first = min(p for p, _, h, _ in pages if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert said[page] == (len(body), digest, "response" if page == first else "revisit", None if page == first else first)
        head, _, rest = records[page].partition(b"\r\n\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert rest[size:] == b"\r\n\r\n"
        assert rest[:size].partition(b"\r\n\r\n")[2] == (body if page == first else b"")


def test_headers_come_from_whole_records(spark):
    # A made-up archive whose header names another payload's digest.
    path, odd = fresh_dir(spark, "archive"), fresh_dir(spark, "archive")
    archive.write_archive(spark.createDataFrame([(1, "u", "ab")], "page_id long, url string, html string"), path)
    spark.read.parquet(f"{path}/payloads").write.parquet(f"{odd}/payloads")
    records = spark.read.parquet(f"{path}/records")
    wrong = "cast(regexp_replace(cast(headers AS string), 'sha1:[A-Z2-7]+', 'sha1:AAAA') AS binary)"
    records.selectExpr("page_id", f"{wrong} AS headers", "digest").write.parquet(f"{odd}/records")
    with pytest.raises(Exception, match="damaged payload AAAA"):
        archive.read_headers(spark, odd).collect()


def test_small_payloads_are_all_responses(spark):
    path = fresh_dir(spark, "archive")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    archive.write_archive(pages, path, least_bytes=3)
    assert [r.refers_to for r in archive.read_headers(spark, path).orderBy("page_id").collect()] == [None, None, None, 3]


def test_license_notices(spark):
    # Made-up texts; the notices name real licenses.
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore"), (2, "Licensed under CC BY-NC 4.0.\nlicensed under CC BY 4.0"), (3, "a driving licence"), (4, None), (5, ""), (6, "under the GNU General Public License, version 4")]
    out = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.license) for r in out) == [(1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0"), (2, 1, "CC-BY-4.0")]
    for key, name in licenses.NAMES.items():
        assert [found[1] for found in licenses.Scanner()(f"This work is licensed under the {name}.")] == [key]


def test_license_notices_in_long_lines():
    # Made-up prose around a notice.
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(1_000))
    scan = licenses.Scanner()
    for _ in range(20):
        before, after = prose(), prose()
        (line_no, key, saved, other), = scan(f"First line.\n{before} licensed under the Apache License,\n * Version 2.0. {after}")
        assert (line_no, key) == (1, "Apache-2.0") and saved > 0
        assert len(other) < 100 and set(other) < set(f"{before} licensed under the {after}".split())


def test_license_spellings(spark):
    given = {
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: MIT-0": None, "SPDX-License-Identifier: BSD-3-Clause-Clear": None, "Mozilla Public License, v. 2.0": "MPL-2.0",
        "Creative Commons Attribution 4.0 International License": "CC-BY-4.0", "GNU General Public License v3.0": "GPL-3.0", "Apache License 2.0": "Apache-2.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International (CC BY-NC-SA 4.0)": "CC-BY-NC-SA-4.0", "use it under LGPLv2.1": "LGPL-2.1",
        "GNU Lesser General Public License, version 2": None, "the 3-Clause BSD License": "BSD-3-Clause", "runs on Apache 2.0": None, "CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "version 2 of the GNU General Public License": "GPL-2.0", "CC BY 3.0": None, "distributed under MIT": "MIT", "mit Lizenz": None, "CC0 1.0 Universal": "CC0-1.0",
    }
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    out = sorted((r.doc_id, r.license) for r in licenses.license_notices(docs).collect())
    assert out == [(i, key) for i, key in enumerate(given.values()) if key]


def test_every_license_of_a_line(spark):
    # Made-up texts without line breaks.
    both = "Dual-licensed under the MIT License and the Apache License, Version 2.0."
    rows = [(1, both), (2, f"{both} Some prose. {licenses.TERMS['ISC']} More prose, (c) Example Org. {licenses.TERMS['BSD-2-Clause']} Also CC BY 4.0.")]
    out = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.license for r in out if r.doc_id == 1] == ["MIT", "Apache-2.0"]
    assert [r.license for r in out if r.doc_id == 2] == ["MIT", "Apache-2.0", "ISC", "BSD-2-Clause", "CC-BY-4.0"]
    assert {r.line_no for r in out} == {0}


def test_license_texts(spark):
    # Made-up files: terms wrapped as comments, with names filled in, and terms with a word left out.
    wrap = lambda text: "Some prose.\n" + "\n".join(f" * {line}" for line in textwrap.wrap(text, 60)) + "\n\nint x;"
    filled = {key: text.replace("the name of nor", "the name of Example Org nor") for key, text in licenses.TERMS.items()}
    rows = [(key, wrap(text)) for key, text in filled.items()] + [("none", wrap(filled["MIT"].replace("free of charge", "free")))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    out = {rows[r.doc_id][0]: r for r in licenses.license_notices(docs).collect()}
    assert {key: (r.license, r.line_no) for key, r in out.items()} == {key: (key, 1) for key in licenses.TERMS}
    assert out["BSD-3-Clause"].other_words == ["example", "org"]


def test_license_texts_at_any_width():
    # Made-up files with the terms of every license, some with a broken line in the first words.
    scan = licenses.Scanner()
    for width in range(16, 101, 7):
        for key, terms in licenses.TERMS.items():
            for mark in ("", " * ", "# "):
                text = "Prose.\n" + "\n".join(mark + line for line in textwrap.wrap(terms, width)) + "\n" + "int x; " * 500
                assert [(line, found) for line, found, *_ in scan(text)] == [(1, key)], (width, key, mark)


def test_names_against_every_wording():
    # Made-up prose with up to three names; each wording is tried at every place of the whole text.
    draw = random.Random(8)
    scan, keys = licenses.Scanner(), list(licenses.NAMES)
    for _ in range(150):
        chosen = [draw.choice(keys) for _ in range(draw.randint(1, 3))]
        prose = lambda: " ".join("".join(draw.choices("abdefhjkoqruwxyz", k=draw.randint(3, 9))) for _ in range(draw.choice([4, 40, 200])))
        text = "".join(f"{prose()} licensed under the {licenses.NAMES[key]}. " for key in chosen)
        wanted = sorted({m.start(): (len(m[0]), key) for key in keys for m in licenses.WORDINGS[key].finditer(text)}.items())
        assert [key for _, key, *_ in scan(text)] == [key for _, (_, key) in wanted] == chosen


def test_odd_license_tables(spark):
    # A made-up table whose other columns are named like those of the result.
    docs = spark.createDataFrame([(1, "the MIT License", "x", 0.5), (None, "ISC License", "x", 0.5), (2, None, "x", 0.5)], "doc_id long, text string, license string, saved double")
    assert sorted((str(r.doc_id), r.license) for r in licenses.license_notices(docs).collect()) == [("1", "MIT"), ("None", "ISC")]
    assert licenses.license_notices(docs.where("false")).count() == 0
    links = "https://creativecommons.org/licenses/by-sa/4.0/ and https://creativecommons.org/licenses/by/4.0/deed.en"
    assert [found[1] for found in licenses.Scanner()(links)] == ["CC-BY-SA-4.0", "CC-BY-4.0"]
