"""Clean -> score -> report as one restartable run, and the single stages.

Each stage reads the table the previous stage wrote and writes its own
outputs to a fixed folder below ``out_dir`` (overwrite, never append).  A
stage records a completion marker holding the fingerprint of its input and
parameters; on a rerun a stage whose marker matches is skipped, so a run
stopped at any point resumes after the last finished stage and a rerun on
unchanged input rewrites nothing.  Markers are written only after a stage's
outputs are complete, and a stage's fingerprint includes the upstream
marker, so a redone stage invalidates everything after it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.operators import clean as C
from claimcheck.operators import rollups as R
from claimcheck.operators import score as S
from claimcheck.session import (files_signature, path_exists, read_text_file, sub_dir,
                                write_text_file)
from claimcheck.sources import tables
from claimcheck.sources.delimited import write_delimited

CLEANED = "cleaned"
SCORED = "scored"
REPORT = "report"
# Part of every fingerprint: raised when a stage's results change, so tables
# written by older code are made anew.
VERSION = 3
SUMMARY_COLUMNS = ("raw_rows bigint, rejected_rows bigint, duplicates_removed bigint, projects bigint, "
                   "mean_commitment double, max_commitment double, mean_mitigation double, mean_environment double")


class EmptyResult(ValueError):
    """A stage produced no rows."""


def _marker_path(out_dir: str, stage: str) -> str:
    return os.path.join(out_dir, "_stages", f"{stage}.json")


def _read_marker(spark: SparkSession, out_dir: str, stage: str) -> dict | None:
    text = read_text_file(spark, _marker_path(out_dir, stage))
    return None if text is None else json.loads(text)


def _write_marker(spark: SparkSession, out_dir: str, stage: str, info: dict) -> None:
    # written after the stage's output is complete: a marker that exists
    # always describes finished work
    write_text_file(spark, _marker_path(out_dir, stage),
                    json.dumps(info, indent=2, default=str))


def _fingerprint(*parts) -> str:
    return hashlib.sha256("|".join(str(p) for p in (VERSION, *parts)).encode()).hexdigest()[:20]


def run_clean(spark: SparkSession, raw_path: str, out_path: str,
              params: Params = DEFAULT) -> dict:
    """Validate, default and de-duplicate; write; return the summary.

    Rejected and kept rows are counted with observations during the write
    itself, so the summary costs no extra pass.  The observed write runs in
    a child session (same cluster, separate session state), which keeps the
    session's observation bookkeeping out of later MLlib jobs of the caller.
    """
    spark = spark.newSession()
    raw = spark.read.schema(tables.RAW_SCHEMA).parquet(raw_path)
    # asked of a frame of its own: an observation keeps the figures of the first action
    if C.valid_rows(raw, params).isEmpty():
        raise EmptyResult("no activity survived cleaning")
    seen = Observation("validation")
    checked = C.with_validation(raw, params).observe(
        seen, F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"))
    kept_obs = Observation("kept")
    cleaned = (C.kept_projects(C.typed_rows(checked), C.CARRIED_COLUMNS)
               .observe(kept_obs, F.count(F.lit(1)).alias("kept"),
                        F.avg("USD_Commitment").alias("mean_commitment"),
                        F.max("USD_Commitment").alias("max_commitment"),
                        F.avg("ClimateMitigation").alias("mean_mitigation"),
                        F.avg("Environment").alias("mean_environment")))
    cleaned.write.mode("overwrite").parquet(out_path)
    v, k = seen.get, kept_obs.get
    return {"raw_rows": v["raw_rows"], "rejected_rows": v["raw_rows"] - v["valid_rows"],
            "duplicates_removed": v["valid_rows"] - k["kept"], "projects": k["kept"],
            **{c: k[c] for c in ("mean_commitment", "max_commitment", "mean_mitigation", "mean_environment")}}


def run_score(spark: SparkSession, cleaned_path: str, out_path: str,
              params: Params = DEFAULT) -> list[dict]:
    """Score the cleaned table, write it, and return the level distribution."""
    clean = spark.read.parquet(cleaned_path)
    S.score_projects(clean, params).write.mode("overwrite").parquet(out_path)
    dist = R.risk_distribution(spark.read.parquet(out_path))
    return [r.asDict() for r in dist.orderBy("risk_level").collect()]


def run_report(spark: SparkSession, scored_path: str, out_dir: str,
               params: Params = DEFAULT) -> None:
    """Overall statistics as JSON plus the donor, yearly, pattern and top-10
    tables, all computed from the scored table read once into the cache."""
    scored = spark.read.parquet(scored_path)
    if scored.isEmpty():
        raise EmptyResult("the scored table is empty")
    scored = scored.persist()
    R.overall_stats(scored).coalesce(1).write.mode("overwrite").json(
        os.path.join(out_dir, "overall"))
    R.overall_stats(scored).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "overall_table"))
    donors = R.donor_rollup(scored, params)
    donors.write.mode("overwrite").parquet(os.path.join(out_dir, "donor_rollup"))
    R.yearly_trends(scored).write.mode("overwrite").parquet(os.path.join(out_dir, "yearly_trends"))
    R.pattern_analysis(scored).write.mode("overwrite").parquet(
        os.path.join(out_dir, "pattern_analysis"))
    R.top10_donors(spark.read.parquet(os.path.join(out_dir, "donor_rollup"))).write.mode(
        "overwrite").parquet(os.path.join(out_dir, "top10_donors"))
    # spreadsheet copies of the small report tables (one file each)
    for name in ("donor_rollup", "yearly_trends", "pattern_analysis", "top10_donors"):
        write_delimited(spark.read.parquet(os.path.join(out_dir, name)).coalesce(1),
                        os.path.join(out_dir, "csv", name))
    scored.unpersist()


def _run_stage(spark: SparkSession, out_dir: str, stage: str, fingerprint: str,
               work: Callable[[], dict]) -> dict:
    """The stage's marker, after running it unless its input is unchanged.

    The old marker is cancelled before the stage writes, so a table of a run
    that stopped half-way is never taken for a finished one.
    """
    marker = _read_marker(spark, out_dir, stage)
    if not marker or marker.get("input") != fingerprint:
        _write_marker(spark, out_dir, stage, {"input": None})
        _write_marker(spark, out_dir, stage, {"input": fingerprint, **work()})
        marker = _read_marker(spark, out_dir, stage)
    return marker


def run_all(spark: SparkSession, raw_path: str, out_dir: str,
            params: Params = DEFAULT, until: str = REPORT) -> DataFrame:
    """Run (or resume) the stages up to ``until``; return its table.

    That is the cleaned table, the scored table, or the report's overall row.
    """
    if not path_exists(spark, raw_path):
        raise FileNotFoundError(f"raw input not found: {raw_path}")
    cleaned, scored, report = (os.path.join(out_dir, s) for s in (CLEANED, SCORED, REPORT))
    done = _run_stage(spark, out_dir, CLEANED,
                      _fingerprint("clean", files_signature(spark, raw_path), repr(params)),
                      lambda: {"summary": run_clean(spark, raw_path, cleaned, params)})
    if until == CLEANED:
        return spark.read.parquet(cleaned)
    done = _run_stage(spark, out_dir, SCORED,
                      _fingerprint("score", json.dumps(done, sort_keys=True), repr(params)),
                      lambda: {"distribution": run_score(spark, cleaned, scored, params)})
    if until == SCORED:
        return spark.read.parquet(scored)
    _run_stage(spark, out_dir, REPORT,
               _fingerprint("report", json.dumps(done, sort_keys=True), repr(params)),
               lambda: run_report(spark, scored, report, params) or {})
    return spark.read.parquet(os.path.join(report, "overall_table"))


def run_dir(spark: SparkSession, folder: str, params: Params = DEFAULT) -> str:
    """Where the tables made from a folder are written."""
    return sub_dir(spark, "runs", _fingerprint(folder, repr(params)))


def run_folder(spark: SparkSession, folder: str, params: Params = DEFAULT,
               until: str = REPORT) -> DataFrame:
    """The run over a folder's activity table, in one fixed place for each
    folder and set of parameters."""
    return run_all(spark, tables.table_path(folder, "aid_activities"),
                   run_dir(spark, folder, params), params, until)


def clean_activities(spark: SparkSession, folder: str, params: Params = DEFAULT,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned table, written first if it isn't up to date.

    ``extra`` names further columns of it, see ``CARRIED_COLUMNS``.
    """
    return run_folder(spark, folder, params, CLEANED).select(*C.CLEAN_COLUMNS, *extra)


def cleaning_summary(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """One row accounting for every raw row, with means of the cleaned table.

    The figures were observed while the cleaned table was written, so they
    cost no pass of their own.
    """
    clean_activities(spark, folder, params)
    marker = _read_marker(spark, run_dir(spark, folder, params), CLEANED)
    columns = [c.split()[0] for c in SUMMARY_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(marker["summary"][c] for c in columns)], SUMMARY_COLUMNS)


def score_activities(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The scored table, written first if it isn't up to date."""
    return run_folder(spark, folder, params, SCORED)


def end_to_end_run(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The whole run over a folder's activity table; returns the overall statistics."""
    return run_folder(spark, folder, params)
