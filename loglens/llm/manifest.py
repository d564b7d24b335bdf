"""A Merkle manifest of a dataset: a digest for every row, and one for the whole.

Rows are leaves. Within a group they stand in order, and every three neighbours make
the node above them until one is left; the groups' last nodes make a tree in the same
way, and its top is the root. A row's siblings on the way up are its proof: with them
anyone can work out the root from that row alone.

Trees are worked on in superblocks of ``SPAN`` neighbouring nodes, so no task holds a
whole group. A first pass reduces each superblock to the node at its top. Those few
nodes give the part of every proof that lies outside a superblock. A second pass brings
leaves and outer nodes together, one superblock at a time, and finishes there: it
reduces again, joins the two parts of each proof, and folds the rows up to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import written
from loglens.operators.ranking import row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
SPAN = RUN**8
_OUTER = "tree string, at long, before array<string>, after array<string>, subroot string, root string"


def _hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _sized(value: Column) -> Column:
    """A value with its length in bytes before it, so that neighbours can't be confused."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values in hexadecimal digits."""
    return F.sha2(F.concat(*[_sized(c) for c in columns]), 256)


def _levels(nodes: list[str], first: bool, span: int) -> list[list[str]]:
    """A superblock's nodes, level by level up to a single one.

    A tree's first superblock ends there if it is the only one; if not, it is full, and
    ends where the others do, which go up as many levels whatever they hold.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (span > 1 and not first):
        below = levels[-1]
        levels.append([_hashed("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
        span //= RUN
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node in its run, on each level."""
    before, after = [], []
    for level in levels[:-1]:
        start = place // RUN * RUN
        before.append("".join(level[start:place]))
        after.append("".join(level[place + 1 : start + RUN]))
        place //= RUN
    return before, after


def _block(span: int) -> Column:
    return F.floor(F.col("at") / span).alias("block")


def _reduced(nodes: DataFrame, span: int) -> DataFrame:
    """The top node of every superblock, with the superblock's number as its place."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        top = _levels(rows.sort_values("at")["digest"].tolist(), key[1] == 0, span)[-1]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "digest": top})

    return nodes.groupBy("tree", _block(span)).applyInPandas(run, "tree string, at long, digest string")


def _with_outer(nodes: DataFrame, outer: DataFrame, span: int) -> DataFrame:
    """Siblings up to the root for every node, from those of its superblock's top."""

    def run(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("at"), above.iloc[0]
        levels = _levels(rows["digest"].tolist(), top["at"] == 0, span)
        paths = [_siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame(
            {
                "tree": rows["tree"],
                "at": rows["at"],
                "before": [[*b, *top["before"]] for b, _ in paths],
                "after": [[*a, *top["after"]] for _, a in paths],
                "subroot": top["subroot"],
                "root": top["root"],
            }
        )

    return nodes.groupBy("tree", _block(span)).cogroup(outer.groupBy("tree", "at")).applyInPandas(run, _OUTER)


def _finished(rows: pd.DataFrame, above: pd.DataFrame, span: int) -> pd.DataFrame:
    """Proof and folded root of every leaf of one superblock."""
    rows, top = rows.sort_values("at"), above.iloc[0]
    levels = _levels(rows["digest"].tolist(), top["at"] == 0, span)
    proofs, folded = [], []
    for i, node in enumerate(rows["found"]):
        before, after = _siblings(levels, i)
        path = [*zip(before, after), *zip(top["before"], top["after"])]
        proofs.append(_hashed("".join(b + a for b, a in path)))
        for b, a in path:
            node = _hashed(b + node + a)
        folded.append(node)
    made = {"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": top["subroot"], "root": top["root"], "proof_sha256": proofs, "folded_root": folded}
    return pd.DataFrame(made)


def _climbed(nodes: DataFrame, span: int) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, the tops of those, up to one for each tree."""
    steps = [nodes]
    while len(steps) == 1 or steps[-1].agg(F.max("at")).first()[0]:
        steps.append(written(_reduced(steps[-1], span), "tree-nodes"))
    return steps


def _descended(steps: list[DataFrame], outer: DataFrame, span: int) -> DataFrame:
    """Siblings for the nodes of the first of ``steps``, from those of the last."""
    for nodes in reversed(steps[:-1]):
        outer = written(_with_outer(nodes, outer, span), "tree-paths")
    return outer


def audited(docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS, span: int = SPAN) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    ``docs`` has ``doc_id``, ``source`` (the group) and the other ``fields``, which a leaf
    covers in their order. Where ``received`` names another column for a field, that column
    holds the value of the copy to check. ``folded_root`` is worked out from the copy and
    the original's siblings, and ``verified`` tells whether it is the root.

    Rows stand in order of ``doc_id`` and then of their digests, so equal rows are
    interchangeable. A null is a value of its own, also as a source, and comes first.
    ``span`` is the size of a superblock, a power of ``RUN``.
    """
    copy = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _sized(F.col("source")).alias("tree"), leaf([F.col(f) for f in fields]).alias("digest"), leaf(copy).alias("found")
    )
    place = (F.col("rank") - 1).alias("at")
    leaves = row_number(leaves, ["doc_id", "digest", "found"], ["tree"]).select("doc_id", "tree", "digest", "found", place)
    groups = _climbed(leaves, span)
    source = F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)"))
    subroots = row_number(groups[-1].select("tree", "digest", source.alias("source")), ["source"])
    subroots = written(subroots.select(F.col("tree").alias("group"), F.lit("").alias("tree"), place, "digest"), "subroots")
    whole = _climbed(subroots.drop("group"), span)
    nothing = F.array().cast("array<string>")
    root = whole[-1].select("tree", "at", nothing.alias("before"), nothing.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = _descended(whole, root, span).drop("tree", "subroot").join(subroots.drop("tree"), "at")
    tops = paths.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", F.col("digest").alias("subroot"), "root")
    outer = _descended(groups[1:], tops, span)
    columns = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        return _finished(rows, above, span)

    done = leaves.groupBy("tree", _block(span)).cogroup(outer.groupBy("tree", "at")).applyInPandas(finish, columns)
    return done.withColumn("verified", F.col("folded_root") == F.col("root"))
