"""Text models fitted many at a time: per marker, sector and year, and for a cut-off.

All of them use the text model of ``models``.  Their vocabularies come from
one count of terms per group (``text_vectors.term_counts``), and the fits run
side by side, each spread over the cluster, so no group has to fit into a task.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, MARKER_COLUMNS, Params
from claimcheck.operators import models as M
from claimcheck.operators.selection import hash_rank, seeded_hash
from claimcheck.operators.text_vectors import (DOC_KEY, feature_stages, group_vocabularies, term_counts, vocabulary,
                                               vocabulary_list)
from claimcheck.session import materialize, side_by_side

# Parts of the projects; each is judged by models that learned from the others.
CROSS_FIT_PARTS = 3
PROBABILITIES = ("mitigation_probability", "adaptation_probability", "environment_probability", "biodiversity_probability")


# -- markers that a text calls for ------------------------------------------------

def _declared_model(train: DataFrame, marker: str, params: Params):
    """A regression for one marker, or the only answer (0.0 or 1.0) that ``train`` holds."""
    rows = train.withColumn("_declared", (F.col(marker) > 0).cast("int"))
    counts = M.label_counts(rows, "_declared")
    if len(counts) < 2:
        return float(max(counts, default=0))
    data = M.class_weights(rows, "_declared", counts).withColumn("_label", F.col("_declared").cast("double"))
    return M.balanced_regression(sum(counts.values()), params).fit(M.fewer_waves(data.select("_features", "_label", "_w")))


def marker_probabilities(docs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """How probable each marker is by a project's text, judged by models that never saw the project.

    ``docs`` has the key, ``terms`` and the four markers.  A project's part
    depends on its key alone, and the vocabulary on texts alone, so its own
    markers have no way into its own probabilities.
    """
    terms, idf, _ = vocabulary_list(vocabulary(docs, params))
    if not terms:  # no text tells anything
        return docs.select(*DOC_KEY, *MARKER_COLUMNS, *[F.lit(0.5).alias(p) for p in PROBABILITIES])
    vectors = Pipeline(stages=feature_stages(terms, idf)).fit(docs).transform(docs)
    part = F.pmod(seeded_hash(DOC_KEY, params.seed), F.lit(CROSS_FIT_PARTS))
    rows = materialize(vectors.select(*DOC_KEY, *MARKER_COLUMNS, "_features", part.alias("_part")))
    tasks = [(p, marker) for p in range(CROSS_FIT_PARTS) for marker in MARKER_COLUMNS]
    models = dict(zip(tasks, side_by_side(
        lambda task: _declared_model(rows.filter(F.col("_part") != task[0]), task[1], params), tasks)))

    def judged(p: int) -> DataFrame:
        out = rows.filter(F.col("_part") == p)
        for marker, name in zip(MARKER_COLUMNS, PROBABILITIES):
            model = models[p, marker]
            if isinstance(model, float):
                out = out.withColumn(name, F.lit(model))
            else:
                out = model.transform(out).withColumn(name, vector_to_array("_prob")[1]).drop("_raw", "_prob", "_pred")
        return out.select(*DOC_KEY, *MARKER_COLUMNS, *PROBABILITIES)

    return reduce(DataFrame.unionByName, map(judged, range(CROSS_FIT_PARTS)))


def marker_suggestions(judged: DataFrame) -> DataFrame:
    """Markers that a text calls for but the project lacks, and the other way round."""
    def names(declared: bool, likely: bool):
        return F.array_compact(F.array(*[
            F.when(((F.col(m) > 0) == declared) & ((F.col(p) >= 0.5) == likely), F.lit(m))
            for m, p in zip(MARKER_COLUMNS, PROBABILITIES)]))

    return judged.select(*DOC_KEY, *PROBABILITIES, names(False, True).alias("missing_markers"),
                         names(True, False).alias("unsupported_markers"))


def marker_aucs(judged: DataFrame) -> DataFrame:
    """(marker, auc, declared, undeclared): how well the probabilities rank declared projects first."""
    rows = [(m, *M.binary_auc(judged.withColumn("_y", (F.col(m) > 0).cast("int")), p, "_y"))
            for m, p in zip(MARKER_COLUMNS, PROBABILITIES)]
    return judged.sparkSession.createDataFrame(rows, "marker string, auc double, declared bigint, undeclared bigint")


# -- one model for each sector ------------------------------------------------------

LEAST_ROWS = 10
NO_SECTOR = -1


def sector_text_models(docs: DataFrame, folder: str, params: Params = DEFAULT) -> DataFrame:
    """A text model for each sector against the general one, on the same held-out projects.

    ``docs`` has the key, ``sector_code``, ``sector``, ``text_label`` and
    ``terms``.  Sectors with fewer than LEAST_ROWS projects of either label
    get no model.  Models are saved as ``folder``/sector=<code>.
    """
    rows = docs.withColumn("_sector", F.coalesce("sector_code", F.lit(NO_SECTOR)).cast("bigint"))
    found = rows.groupBy("_sector", "text_label").agg(F.count(F.lit(1)).alias("n"), F.min("sector").alias("sector")).collect()
    counts = {(r["_sector"], r["text_label"]): r["n"] for r in found}
    names = {r["_sector"]: r["sector"] for r in found}
    quota = F.create_map(*[F.lit(x) for (s, label), n in counts.items() for x in (f"{s}/{label}", round(n * params.test_share))])
    held = F.col("_rank") < quota[F.concat_ws("/", "_sector", "text_label")]
    # 4096 hash buckets for each sector and label keep the ranking's lookup small
    split = materialize(hash_rank(rows, ["_sector", "text_label"], DOC_KEY, params.seed, bits=12, out="_rank")
                        .select("_sector", "text_label", "terms", held.alias("_held")).hint("rebalance", "_sector"))
    train, test = split.filter("not _held"), split.filter("_held")
    terms = materialize(term_counts(train, "_sector"))
    sizes = train.groupBy("_sector").agg(F.count(F.lit(1)).alias("n_docs"))
    vocabularies = materialize(group_vocabularies(terms, sizes, "_sector", params))
    everyone = F.lit(0).alias("_all")
    general_vocabulary = group_vocabularies(
        terms.groupBy(everyone, "term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("total_count").alias("total_count")),
        train.groupBy(everyone).agg(F.count(F.lit(1)).alias("n_docs")), "_all", params)
    general = M.fit_text_model(train, general_vocabulary, params=params)

    def compare(sector: int) -> tuple:
        positives = counts.get((sector, 1), 0)
        projects = positives + counts.get((sector, 0), 0)
        trained = min(positives, projects - positives) >= LEAST_ROWS
        own_auc = general_auc = None
        if trained:
            mine = F.col("_sector") == sector
            model = M.fit_text_model(train.filter(mine), vocabularies.filter(mine), params=params)
            own_auc, general_auc = (M.evaluate_text_model(m, test.filter(mine)) for m in (model, general))
            if model is not None:
                model.save(os.path.join(folder, f"sector={sector}"))
        return (None if sector == NO_SECTOR else sector, names[sector], projects, positives, trained, own_auc, general_auc)

    return docs.sparkSession.createDataFrame(
        side_by_side(compare, sorted(names)),
        "sector_code bigint, sector string, projects bigint, positives bigint, trained boolean, sector_auc double, general_auc double")


# -- training on the past alone -------------------------------------------------------

def retraining_backtest(docs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """For every year but the first, a text model of all earlier years judged on that year.

    ``docs`` has ``Year``, ``text_label`` and ``terms``.  Terms are counted
    once for each year; a year's vocabulary adds up the counts before it.
    Each project becomes one vector of the terms of all vocabularies, in which
    a year's model gives those outside its own vocabulary no weight.
    """
    dated = docs.filter(F.col("Year").isNotNull())
    years = sorted(r["Year"] for r in dated.select("Year").distinct().collect())[1:]
    later = F.explode(F.filter(F.lit(years).cast("array<int>"), lambda y: y > F.col("Year"))).alias("test_year")
    terms = (term_counts(dated, "Year").select("term", "doc_freq", "total_count", later).groupBy("test_year", "term")
             .agg(F.sum("doc_freq").alias("doc_freq"), F.sum("total_count").alias("total_count")))
    sizes = dated.select(later).groupBy("test_year").agg(F.count(F.lit(1)).alias("n_docs"))
    vocabularies = materialize(group_vocabularies(terms, sizes, "test_year", params))
    known = sorted(r["term"] for r in vocabularies.select("term").distinct().collect())
    counted = (feature_stages(known, [1.0] * len(known))[0].transform(dated) if known
               else dated.withColumn("_tf", F.lit(None).cast("int")))
    rows = materialize(counted.select("Year", "text_label", "_tf").hint("rebalance", "Year"))
    found = {(r["Year"], r["text_label"]): r["n"] for r in
             rows.groupBy("Year", "text_label").agg(F.count(F.lit(1)).alias("n")).collect()}

    def judge(year: int) -> tuple:
        def count(years_in, labels=(0, 1)) -> int:
            return sum(n for (y, label), n in found.items() if years_in(y) and label in labels)

        own, idf, _ = vocabulary_list(vocabularies.filter(F.col("test_year") == year))
        weights = dict(zip(own, idf))
        stages = feature_stages(known, [weights.get(term, 0.0) for term in known])[1:] if own else []
        fitted = M.fit_regression(rows.filter(F.col("Year") < year), stages, params=params) if own else None
        model = M.TextModel(fitted, known) if fitted else None
        return (year, count(lambda y: y < year), count(lambda y: y < year, (1,)), count(lambda y: y == year),
                count(lambda y: y == year, (1,)), M.evaluate_text_model(model, rows.filter(F.col("Year") == year)))

    return docs.sparkSession.createDataFrame(
        side_by_side(judge, years), "test_year int, train_projects bigint, train_positives bigint, test_projects bigint, "
        "test_positives bigint, auc double")


# -- from which probability a project is flagged ------------------------------------------

def cutoff_table(scored: DataFrame, recall_weight: int = 4) -> DataFrame:
    """Flagged projects, hits, precision, recall and F2 of each part for the cut-offs 1 to 99 %.

    ``scored`` has ``part``, ``text_label`` and ``probability``.  Projects are
    counted once by the highest cut-off that still flags them; what is summed
    up after that has at most 100 rows for each part.
    """
    percents = F.transform(F.sequence(F.lit(1), F.lit(99)), lambda p: F.when(F.col("probability") >= p / 100.0, p))
    reached = F.coalesce(F.array_max(percents), F.lit(0))
    label = F.col("text_label")
    counted = scored.groupBy("part", reached.alias("reached")).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("p"))
    at_least = F.col("reached") >= F.col("cutoff_percent")
    table = (counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(99))).alias("cutoff_percent"))
             .groupBy("part", "cutoff_percent")
             .agg(F.sum("n").alias("projects"), F.sum("p").alias("positives"),
                  F.sum(F.when(at_least, F.col("n")).otherwise(0)).alias("flagged"),
                  F.sum(F.when(at_least, F.col("p")).otherwise(0)).alias("hits")))
    return (table.withColumn("precision", F.try_divide("hits", "flagged")).withColumn("recall", F.try_divide("hits", "positives"))
            .withColumn("f2", F.try_divide((recall_weight + 1.0) * F.col("hits"),
                                           recall_weight * F.col("positives") + F.col("flagged"))))


def flag_cutoff(docs: DataFrame, params: Params = DEFAULT) -> tuple[M.TextModel | None, DataFrame | None]:
    """(model, cut-offs of the validation and test part); both None when a part to learn from has one label.

    The cut-off with the best F2 on the validation part, the lowest of equal
    ones, is ``chosen``.  The test part influences neither model nor choice.
    """
    split = materialize(M.stratified_split(docs, params=params))
    inner = materialize(M.stratified_split(split.filter("split = 'train'").drop("split"),
                                           params=params.but(seed=params.seed + 1)))
    fitted, validation = inner.filter("split = 'train'"), inner.filter("split = 'test'")
    if len(M.label_counts(validation, "text_label")) < 2:
        return None, None
    model = M.fit_text_model(fitted, vocabulary(fitted, params), params=params)
    if model is None:
        return None, None
    parts = (validation.withColumn("part", F.lit("validation"))
             .unionByName(split.filter("split = 'test'").withColumn("part", F.lit("test"))))
    # written first, or the model would score a project again for each of the 99 cut-offs
    scored = materialize(model.probability(parts).select("part", "text_label", "probability"))
    table = materialize(cutoff_table(scored))
    best = (table.filter("part = 'validation'").orderBy(F.desc("f2"), "cutoff_percent").limit(1)
            .select(F.col("cutoff_percent").alias("best")))
    return model, table.crossJoin(best).withColumn("chosen", F.col("cutoff_percent") == F.col("best")).drop("best")
