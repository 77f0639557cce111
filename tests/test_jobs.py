"""Jobs whose results no SQL statement covers, and parameters given to jobs."""

from __future__ import annotations

from claimcheck.config import DEFAULT, TOOL_LEVELS
from claimcheck.operators import models as M
from claimcheck.operators import score as S
from claimcheck.plans import jobs, pipeline, training
from claimcheck.sources.delimited import read_delimited, write_delimited


def test_a_changed_keyword_list_reaches_jobs_and_label(spark, sf0001):
    params = DEFAULT.but(keywords=("water", "road"))
    assert {r.keyword for r in jobs.keyword_stats(spark, sf0001, params).collect()} <= {"water", "road"}
    usual, changed = (jobs.text_features(spark, sf0001, p).agg({"env_score": "max"}).first()[0]
                      for p in (DEFAULT, params))
    assert usual > 2 >= changed


def test_same_configuration_changes_no_score(spark, sf0001):
    assert S.score_changes(jobs.clean_activities(spark, sf0001), DEFAULT, DEFAULT).isEmpty()


def test_level_moves_cover_all_changes(spark, sf0001):
    changes = jobs.config_change_impact(spark, sf0001)
    moves = spark.read.parquet(f"{pipeline.run_dir(spark, sf0001)}/config_change/level_moves").collect()
    assert sum(m.projects for m in moves) == changes.count() > 0


def test_title_batch_reports_levels_in_order(spark, sf0001):
    total = jobs.title_batch_analysis(spark, sf0001).first().total_projects
    levels = spark.read.parquet(f"{pipeline.run_dir(spark, sf0001)}/titles/levels").collect()
    assert sum(r["count"] for r in levels) == total
    names = [r.risk_level for r in levels]
    assert names == [n for n in TOOL_LEVELS if n in names]


def test_spreadsheet_files_keep_every_character(spark, tmp_path):
    # titles made up to hold all that delimited files can damage
    titles = ['a, "b" c', "back\\slash\\", '\\"', "two\nlines", "dos\r\nline", "old\rline", "  blanks  ", "위험", '"', ",",
              "tab\tend", "'single'", "﻿mark", "#hash"]
    rows = spark.createDataFrame([(t, i / 7) for i, t in enumerate(titles)], "title string, amount double")
    write_delimited(rows.repartition(3), str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("*.csv"))
    assert files and all(f.read_bytes().startswith("﻿title,amount\n".encode()) for f in files)
    back = read_delimited(spark, str(tmp_path / "out"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_spreadsheet_export_equals_scored_table(spark, sf001):
    got = jobs.spreadsheet_export(spark, sf001)
    want = jobs.score_activities(spark, sf001).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_folds_report_mean_and_spread(spark, sf0001):
    folds = spark.createDataFrame([(0, 0.5), (1, 0.7), (2, None)], "fold int, auc double")
    found = M.cv_summary(folds).first()
    assert abs(found.mean_auc - 0.6) < 1e-9 and abs(found.std_auc - 0.1) < 1e-9


def test_search_saves_the_best_model(spark, sf001):
    rows = training.hyperparameter_search(spark, sf001).collect()
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].auc == max(r.auc for r in rows) and best[0].test_auc > 0.7
    path = training.model_dir(spark, sf001, DEFAULT, "text-best")
    assert M.TextModel.load(path).terms
