"""The pipeline's stages on small made-up documents, and the jobs on the sample tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from loglens.llm import jobs


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(n))
    clean = [(i, prose(120)) for i in range(100)]
    item, passage = prose(30), prose(60)
    rows = clean + [(200, clean[3][1]), (201, clean[4][1].upper()), (202, prose(60) + " " + item), (203, "short"), (204, None)]
    rows += [(300 + i, f"{prose(70)} {passage} {prose(70)}") for i in range(3)]
    docs = spark.createDataFrame([(d, t, "en", None, len(t or "")) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    short = [(2, "a"), (3, None), (4, " ".join(clean[5][1].split()[:9]))]
    spark.createDataFrame([(1, item), *short], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    out = {r.doc_id: r.text for r in kept.collect()}
    assert set(out) == {*range(100), 300, 301, 302}
    assert all(out[i] == t for i, t in clean)
    assert [passage in out[i] for i in (300, 301, 302)] == [True, False, False]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 103


def test_cuts_leave_other_characters_alone(spark):
    # Made-up texts; the replacement characters stand for damage in the source. é and è share their first byte.
    passage = "".join(random.Random(5).choices("abcdefghij ", k=150))
    rows = [(1, f"one é{passage}è"), (2, f"two \ufffd far away, {passage}é end \ufffd")]
    docs = spark.createDataFrame([(d, t, len(t)) for d, t in rows], "doc_id long, text string, n_chars long")
    out = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert out == {1: rows[0][1], 2: "two \ufffd far away,  end \ufffd"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "job,table",
    [
        (jobs.url_verdicts, "pages"),
        (jobs.benchmark_contamination, "documents"),
        (jobs.quality_verdicts, "documents"),
        (jobs.near_duplicate_groups, "documents"),
        (jobs.repeated_text, "documents"),
        (jobs.piece_encoding, "documents"),
        (jobs.language_predictions, "documents"),
        (jobs.archived_pages, "pages"),
    ],
)
def test_every_row_gets_a_result(spark, data_root, folder, job, table):
    data_dir = os.path.join(data_root, folder)
    assert job(spark, data_dir).count() == spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).count()
