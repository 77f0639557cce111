"""The clean -> score -> report run: outputs, resume and failure cases."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from claimcheck.plans import jobs, pipeline
from claimcheck.session import files_signature
from claimcheck.sources import tables


def test_run_writes_all_tables_and_resumes(spark, sf0001, tmp_path):
    raw = tables.table_path(sf0001, "aid_activities")
    out = str(tmp_path / "run")
    first = pipeline.run_all(spark, raw, out).drop("generated_at").collect()
    for name in ("cleaned", "scored", "report/overall", "report/donor_rollup",
                 "report/yearly_trends", "report/pattern_analysis", "report/top10_donors",
                 "report/csv/donor_rollup", "report/csv/yearly_trends"):
        assert os.path.exists(os.path.join(out, name, "_SUCCESS")), name
    assert first == jobs.risk_report(spark, sf0001).drop("generated_at").collect()
    exported = spark.read.option("header", True).csv(os.path.join(out, "report/csv/donor_rollup"))
    assert exported.count() == spark.read.parquet(os.path.join(out, "report/donor_rollup")).count()
    stamp = os.path.getmtime(os.path.join(out, "scored", "_SUCCESS"))
    again = pipeline.run_all(spark, raw, out).drop("generated_at").collect()
    assert again == first
    assert os.path.getmtime(os.path.join(out, "scored", "_SUCCESS")) == stamp


def test_run_resumes_after_a_stop(spark, sf0001, tmp_path):
    raw = tables.table_path(sf0001, "aid_activities")
    out = str(tmp_path / "run")
    # a run that stopped right after cleaning: only the first stage is done
    summary = pipeline.run_clean(spark, raw, os.path.join(out, pipeline.CLEANED))
    fp = pipeline._fingerprint("clean", files_signature(spark, raw),
                               repr(pipeline.DEFAULT))
    pipeline._write_marker(spark, out, pipeline.CLEANED, {"input": fp, "summary": summary})
    stamp = os.path.getmtime(os.path.join(out, "cleaned", "_SUCCESS"))
    got = pipeline.run_all(spark, raw, out).drop("generated_at").collect()
    assert os.path.getmtime(os.path.join(out, "cleaned", "_SUCCESS")) == stamp
    assert got == jobs.risk_report(spark, sf0001).drop("generated_at").collect()
    assert summary["projects"] + summary["duplicates_removed"] + summary["rejected_rows"] \
        == summary["raw_rows"]


def test_missing_input_fails_early(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        pipeline.run_all(spark, str(tmp_path / "nothing.parquet"), str(tmp_path / "out"))


def test_empty_input_fails(spark, tmp_path):
    raw = str(tmp_path / "empty.parquet")
    spark.createDataFrame([], tables.RAW_SCHEMA).write.parquet(raw)
    with pytest.raises(pipeline.EmptyResult):
        pipeline.run_all(spark, raw, str(tmp_path / "out"))


def test_half_finished_stage_is_run_again(spark, sf0001, tmp_path, monkeypatch):
    raw, out = tables.table_path(sf0001, "aid_activities"), str(tmp_path / "run")
    first = pipeline.run_all(spark, raw, out, until=pipeline.CLEANED).count()
    other = replace(pipeline.DEFAULT, min_title_chars=40)
    write = pipeline.run_clean

    def stop_after_writing(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(pipeline, "run_clean", stop_after_writing)
    with pytest.raises(KeyboardInterrupt):
        pipeline.run_all(spark, raw, out, other, until=pipeline.CLEANED)
    monkeypatch.undo()
    assert pipeline.run_all(spark, raw, out, until=pipeline.CLEANED).count() == first
