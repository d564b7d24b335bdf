"""URL filters: host and path rules in a memory-mapped, sorted digest array.

The rules are stored in files that Spark hands to every executor: sorted 64-bit
xxhash digests, the verdicts, and the full rule strings. A task maps the files into
memory, so the rules take no heap, and probes all candidates of a batch by binary
search. A digest that matches counts only if the stored string does, too.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import _hadoop_path, fresh_dir

RULES_PER_FILE = 2_000_000


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), letters, letters.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _packed(rules: list[Rule]) -> bytes:
    """One file: number of rules, digests, ends of the strings, allow flags, strings."""
    texts = [f"{r.host}{r.path}".encode() for r in rules]
    digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [texts[i] for i in order]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    allows = np.array([rules[i].verdict == "allow" for i in order], np.uint8)
    return b"".join([np.int64(len(texts)).tobytes(), digests[order].tobytes(), ends.tobytes(), allows.tobytes(), *texts])


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests, self.ends = data[8 : 8 + 8 * n].view(np.uint64), data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.allows, self.texts = data[8 + 16 * n : 8 + 17 * n], data[8 + 17 * n :]

    def find(self, candidates: list[bytes], digests: np.ndarray) -> Iterator[tuple[int, bool]]:
        """Indices of the candidates that are rules, and whether the rule allows."""
        at = np.searchsorted(self.digests, digests)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests):
            rule = int(at[i])
            while rule < len(self.digests) and self.digests[rule] == digests[i]:
                begin = self.ends[rule - 1] if rule else 0
                if self.texts[begin : self.ends[rule]].tobytes() == candidates[i]:
                    yield int(i), bool(self.allows[rule])
                    break
                rule += 1


def _candidates(host: str, path: str, labels: int, lengths: list[int]) -> Iterator[bytes]:
    """Every string that a fitting rule can have, if rules have at most ``labels`` host labels."""
    parts = host.split(".")[-labels:]
    for i in range(len(parts)):
        for n in lengths:
            if n <= len(path):
                yield f"{'.'.join(parts[i:])}{path[:n]}".encode()


def judged(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    The longest fitting rule decides; among equal rules the first. A URL that no rule
    fits gets ``otherwise`` and a null rule, as do null URLs and those without ``://``.
    """
    spark, names = pages.sparkSession, []
    rules = list({(r.host, r.path): r for r in reversed(rules)}.values())
    folder = fresh_dir(spark, "url-rules")
    for i in range(0, len(rules), RULES_PER_FILE):
        path = posixpath.join(folder, f"{posixpath.basename(folder)}-{i}.rules")
        fs, target = _hadoop_path(spark, path)
        stream = fs.create(target)
        stream.write(bytearray(_packed(rules[i : i + RULES_PER_FILE])))
        stream.close()
        spark.sparkContext.addFile(path)
        names.append(posixpath.basename(path))
    labels, lengths = max((r.host.count(".") + 1 for r in rules), default=1), sorted({len(r.path) for r in rules})

    @F.pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        files = [RuleFile(SparkFiles.get(name)) for name in names]
        for hosts, paths in batches:
            owners, candidates = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                for text in _candidates(host, path, labels, lengths):
                    owners.append(i)
                    candidates.append(text)
            digests = np.array([xxhash.xxh64_intdigest(t) for t in candidates], np.uint64)
            best: dict[int, tuple[int, str, str]] = {}
            for file in files:
                for c, allows in file.find(candidates, digests):
                    found = (len(candidates[c]), candidates[c].decode(), "allow" if allows else "block")
                    best[owners[c]] = max(best.get(owners[c], found), found)
            rows = [best.get(i, (0, None, otherwise))[1:] for i in range(len(hosts))]
            yield pd.DataFrame(rows, columns=["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    return split.withColumn("found", verdicts("host", "path")).select("page_id", "host", "path", "found.*")
