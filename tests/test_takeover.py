"""Recovered clicks and migrated counters: results by hand, and a second run that changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from loglens.functions.time import repaired_datetime
from loglens.streaming.jobs import REJECT_SCHEMA

UTC = dt.timezone.utc


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)


def test_times_that_can_be_repaired(spark):
    texts = {
        "2026-3-1 4:05:6": "20260301040506", "2026/03/01T04:05:06.123": "20260301040506", "2026-03-01 04:05:06": "20260301040506",
        "2026-03/01 04:05:06": None, "2026-02-30 04:05:06": None, "2026-03-01 04:05:06.": None, "2026-03-01  04:05:06": None,
        "2026-03-01 04:05:06\n": None, "26-03-01 04:05:06": None, "2026-03-01 24:05:06": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text STRING")
    assert {r[0]: r[1] for r in rows.select("text", repaired_datetime(rows.text)).collect()} == texts


RECOVERED = {
    ("course", "20260301_3", 1, 1, 2), ("search", "20260301_one.example_3", 0, 1, 1),
    ("course", "20260302_4", 0, 1, 1), ("search", "20260302_one.example_4", 0, 1, 1),
}
