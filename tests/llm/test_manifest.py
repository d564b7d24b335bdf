"""The manifest against a plain tree over all rows, with superblocks of several sizes."""

from __future__ import annotations

import hashlib
import random

import pytest

from loglens.llm.manifest import audited


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top of the tree over ``nodes``, and each node's siblings, level by level."""
    above, places, proofs = list(nodes), list(range(len(nodes))), [[] for _ in nodes]
    while len(above) > 1:
        for i, p in enumerate(places):
            run = above[p - p % 3 : p - p % 3 + 3]
            proofs[i].append((run[: p % 3], run[p % 3 + 1 :]))
            places[i] = p // 3
        above = [sha("".join(above[i : i + 3])) for i in range(0, len(above), 3)]
    return (above or [None])[0], proofs


def by_hand(rows):
    """Leaf, subroot, root, proof and folded root of every row ``(doc_id, source, lang, n_chars, text, copy)``."""
    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row, text: sha("".join(map(sized, (*row[:4], text))))
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((order(row[0]), leaf(row, row[4]), leaf(row, row[5]), row[0]))
    names = sorted(groups, key=order)
    made = [tree([r[1] for r in sorted(groups[name])]) for name in names]
    root, outer = tree([top for top, _ in made])
    out = []
    for name, (top, proofs), above in zip(names, made, outer):
        for (_, own, found, doc_id), path in zip(sorted(groups[name]), proofs):
            siblings = [*path, *above]
            for before, after in siblings:
                found = sha("".join([*before, found, *after]))
            out.append((doc_id, own, top, root, sha("".join("".join(b + a) for b, a in siblings)), found, found == root))
    return sorted(out, key=str)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, copy string").withColumnRenamed("copy", "digest")


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_every_row(spark, levels):
    rng = random.Random(levels)
    rows = []
    for i, (source, n) in enumerate({"hot": 100, None: 1, "": 2, "b:c": 3, "é": 4, "a": 9, "z": 10, "Z": 27, "y": 28}.items()):
        for k in range(n):
            text = rng.choice([None, "", "one\ntwo", f"text {k}", "ünï\n"])
            rows.append((rng.choice([k, -k, 10**12 + k]) * 10 + i, source, rng.choice([None, "en"]), rng.choice([None, 3]), text, text and text.replace("\n", rng.choice(["", "\n"]))))
    rows += [rows[0], rows[0], (None, "hot", None, None, None, None)]
    rng.shuffle(rows)
    out = sorted((tuple(r) for r in audited(documents(spark, rows), {"text": "digest"}, span=3**levels).collect()), key=str)
    assert out == by_hand(rows)
    assert {r[-1] for r in out} == {True, False}


def test_one_row_and_none(spark):
    one = (7, "s", "en", 1, "x", "x")
    row = audited(documents(spark, [one])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha("")
    assert audited(documents(spark, [one]).where("false")).count() == 0
