"""Format writers and save modes: round trips through the written files."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from loglens.operators import sinks
from loglens.plans import tables as tq
from loglens.sources import delimited
from tests.compare import duck_rows


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_json_lines_parse_to_typed_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    written = [json.loads(r.line) for r in tq.json_write(spark, data_dir).collect()]
    _, expected = duck_rows(tq.DELIMITED_SCAN_TYPED_SQL, data_dir)
    cols = ["id", "name", "gender", "salary", "expenses"]
    as_dicts = [{c: v for c, v in zip(cols, row) if v is not None} for row in expected]
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(map(key, written)) == sorted(map(key, as_dicts))


def test_pipe_round_trip_reads_back_with_pipe_separator(spark):
    # Made-up employee rows for the test.
    rows = spark.createDataFrame(
        [("1", "Ann", "Female", "50000", "1200"), ("2", None, "Male", "60000", None)],
        "id STRING, name STRING, gender STRING, salary STRING, expenses STRING",
    )
    target = os.path.join(tempfile.mkdtemp(prefix="pipe-"), "out")
    sinks.save(rows, target, "error", "pipe")
    lines = sorted(r.value for r in spark.read.text(target).collect())
    assert lines == ["1|Ann|Female|50000|1200", "2||Male|60000|"]
    back = {r.value: r for r in delimited.read_employee_files(spark, target, sep="|").collect()}
    first = back["1|Ann|Female|50000|1200"]
    # The scan decodes gender codes, and a label is not a code.
    assert (first.id, first.name, first.gender, first.salary, first.expenses) == ("1", "Ann", None, "50000", "1200")
    # Trailing empty pieces are dropped when splitting, so a row whose last
    # field is NULL does not read back as five fields.
    assert back["2||Male|60000|"].reject_reason == "not five fields"


def test_save_mode_sequence(spark, odd):
    steps = {r.step: r for r in tq.save_modes(spark, odd).collect()}
    n = steps[1].rows
    assert n > 0 and steps[1].outcome == "written"
    assert steps[2].outcome == "refused" and steps[2].rows == n
    assert steps[3].outcome == "written" and steps[3].rows == n
    assert steps[4].outcome == "written" and steps[4].rows == 2 * n
    assert steps[5].outcome == "written" and steps[5].rows == n
    assert steps[6].outcome == "rejected" and steps[6].rows == n
    assert steps[7].outcome == "written" and steps[7].rows == n


def test_save_checks_before_touching_the_folder(spark):
    rows = spark.createDataFrame([("1",)], "id STRING")
    target = os.path.join(tempfile.mkdtemp(prefix="save-"), "out")
    sinks.save(rows, target, "error", "pipe")
    with pytest.raises(ValueError):
        sinks.save(rows, target, "overwrite", "csv")
    with pytest.raises(ValueError):
        sinks.save(rows, "", "overwrite", "pipe")
    assert spark.read.text(target).count() == 1
