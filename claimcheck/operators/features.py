"""Project- and donor-level features for the models.

Global statistics (mean, standard deviation, 25th percentile) are computed in
one aggregate and attached to every row with a cross join of that single row,
which Spark broadcasts; no row-level data goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, MARKER_COLUMNS, Params
from claimcheck.functions.numbers import money_total, round_half_even
from claimcheck.functions.text import keyword_count
from claimcheck.operators.score import total_markers
from claimcheck.operators.selection import exact_quantile
from claimcheck.session import materialize

ANOMALY_FEATURES = (
    "log_commitment", "log_disbursement", "climate_score", "marker_investment_ratio",
    "commitment_zscore", "climate_zscore", "year_normalized", "high_marker_low_investment",
)

INFLATION_FEATURES = (
    "total_projects", "mitigation_rate", "adaptation_rate", "environment_rate",
    "biodiversity_rate", "actual_green_investment_pct", "avg_investment",
    "high_marker_rate", "marker_reality_gap",
)


def combined_text() -> Column:
    """Title + ' ' + short description, null parts as ''."""
    return F.concat(F.coalesce(F.col("ProjectTitle"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("ShortDescription"), F.lit("")))


def text_features(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """combined_text, keyword score and the rule label of the text model."""
    return (clean
            .withColumn("combined_text", combined_text())
            .withColumn("_text_lower", F.lower("combined_text"))
            .withColumn("env_score",
                        keyword_count(F.col("_text_lower"), params.keywords).cast("int"))
            .drop("_text_lower")
            .withColumn("total_climate_markers", total_markers(fill_null=True).cast("int"))
            .withColumn("text_label",
                        ((F.col("env_score") >= 2) & (F.col("total_climate_markers") == 0))
                        .cast("int")))


TEXT_FEATURE_COLUMNS = ("ProjectTitle", "USD_Commitment", "combined_text", "env_score",
                        "total_climate_markers", "text_label")


def label_rate(features: DataFrame) -> DataFrame:
    """One row: rows, positives, positive rate, and whether one class only."""
    one = features.agg(F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(F.col("text_label") == 1, 1)).alias("positives"))
    return one.select(
        "rows", "positives",
        F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("rows")),
                   F.lit(0.0)).alias("positive_rate"),
        ((F.col("positives") == 0) | (F.col("positives") == F.col("rows")))
        .alias("single_class"))


def _zscore(value: Column, mean: Column, std: Column) -> Column:
    return F.coalesce(F.try_divide(value - mean, F.when(std != 0, std)), F.lit(0.0))


def anomaly_features(clean: DataFrame) -> DataFrame:
    """Eight investment-anomaly features, raw and standard-scaled.

    The needed columns are written once (``materialize``); the raw features
    are computed row by row from that copy.  One aggregate gives the global
    mean / sample std used by the z-scores, a second (once the flag is known)
    the population mean / std used for scaling; the one-row statistics are
    cross-joined.  The exact 25th percentile of commitment comes from
    histogram refinement (see ``selection``), not from a buffer of all values.
    """
    c = F.col("USD_Commitment")
    d = F.col("USD_Disbursement")
    t = total_markers(fill_null=True)
    base = materialize(clean.select("ProjectTitle", "USD_Commitment", "USD_Disbursement",
                                    *MARKER_COLUMNS))
    raw = (base
           .withColumn("_t", t)
           .withColumn("log_commitment", F.log1p(c))
           .withColumn("log_disbursement",
                       F.when(d <= -1, F.lit(0.0)).otherwise(F.coalesce(F.log1p(d), F.lit(0.0))))
           .withColumn("climate_score", F.col("_t") / F.lit(4.0))
           .withColumn("marker_investment_ratio",
                       F.when(c > 0, F.col("_t") / (c / F.lit(1000000.0))).otherwise(F.lit(0.0)))
           .withColumn("year_normalized", F.lit(0.5)))
    stats = raw.agg(
        F.avg("log_commitment").alias("_m_lc"), F.stddev_samp("log_commitment").alias("_s_lc"),
        F.avg("climate_score").alias("_m_cs"), F.stddev_samp("climate_score").alias("_s_cs"))
    q25 = exact_quantile(base, "USD_Commitment", 0.25)
    stats = stats.withColumn("_q25", F.lit(q25).cast("double"))
    feat = (raw.crossJoin(stats)
            .withColumn("commitment_zscore",
                        _zscore(F.col("log_commitment"), F.col("_m_lc"), F.col("_s_lc")))
            .withColumn("climate_zscore",
                        _zscore(F.col("climate_score"), F.col("_m_cs"), F.col("_s_cs")))
            .withColumn("high_marker_low_investment",
                        ((F.col("_t") >= 2) & (c < F.col("_q25"))).cast("int")))
    return standard_scale(feat, ANOMALY_FEATURES, "scaled_features").drop(
        "_t", "_m_lc", "_s_lc", "_m_cs", "_s_cs", "_q25")


def standard_scale(df: DataFrame, columns, out: str) -> DataFrame:
    """Array of columns scaled by mean and population std (0 if constant)."""
    aggs = []
    for i, col in enumerate(columns):
        x = F.col(col).cast("double")
        aggs += [F.avg(x).alias(f"_sm{i}"), F.stddev_pop(x).alias(f"_ss{i}")]
    stats = df.agg(*aggs)
    scaled = [_zscore(F.col(c).cast("double"), F.col(f"_sm{i}"), F.col(f"_ss{i}"))
              for i, c in enumerate(columns)]
    j = df.crossJoin(stats).withColumn(out, F.array(*scaled))
    return j.drop(*[f"_s{k}{i}" for i in range(len(columns)) for k in "ms"])


ANOMALY_COLUMNS = ("ProjectTitle", "USD_Commitment", *ANOMALY_FEATURES, "scaled_features")


def approx_low_investment_flag(clean: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Low-investment flag with an approximate 25th percentile.

    ``percentile_approx`` with accuracy 100000 keeps the rank error below
    N / 100000, well inside the 0.001 N allowed, with a fixed-size sketch per
    partition instead of the exact percentile's full value buffer.
    """
    c = F.col("USD_Commitment")
    base = materialize(clean.select("ProjectTitle", "USD_Commitment", *MARKER_COLUMNS))
    cut = base.agg(F.percentile_approx(c, 0.25, accuracy).alias("cut"))
    return (base.crossJoin(cut)
            .select("ProjectTitle", "USD_Commitment", "cut",
                    ((total_markers(fill_null=True) >= 2) & (c < F.col("cut")))
                    .cast("int").alias("flag")))


def donor_features(clean: DataFrame) -> DataFrame:
    """Donor-level marker rates and sums, money, and the inflation label.

    ``weighted_gap`` tells how far a donor's mean marker sum lies above the one
    that its money gets, which weights every project by its commitment.
    """
    m = [F.coalesce(F.col(x), F.lit(0)) for x in MARKER_COLUMNS]
    names = ("mitigation", "adaptation", "environment", "biodiversity")
    aggs = [F.count(F.lit(1)).alias("total_projects")]
    for name, col in zip(names, m):
        aggs += [F.avg(col).alias(f"{name}_rate"), F.sum(col).cast("double").alias(f"{name}_sum")]
    aggs += [F.avg("USD_Commitment").alias("avg_investment"),
             money_total("USD_Commitment").alias("total_investment"),
             F.avg(total_markers(fill_null=True)).alias("avg_climate_score"),
             (F.avg(total_markers(fill_null=True))
              - F.sum(total_markers(fill_null=True) * F.col("USD_Commitment")) / F.sum("USD_Commitment"))
             .alias("weighted_gap")]
    g = clean.groupBy(F.col("DonorName").alias("donor")).agg(*aggs)
    rounded = [c for c in g.columns if c not in ("donor", "total_projects")]
    for c in rounded:
        g = g.withColumn(c, round_half_even(F.col(c), 4))
    total = F.col("total_investment")
    pct = total * F.col("avg_climate_score") / F.greatest(total, F.lit(1.0)) * 100
    rate_sum = sum((F.col(f"{n}_rate") for n in names[1:]), F.col(f"{names[0]}_rate"))
    return (g.withColumn("actual_green_investment_pct", pct)
            .withColumn("high_marker_rate", F.when(rate_sum >= 2, 1.0).otherwise(0.0))
            .withColumn("marker_reality_gap",
                        F.col("avg_climate_score") - F.col("actual_green_investment_pct") / 100)
            .withColumn("inflation_label",
                        ((F.col("high_marker_rate") > 0.3)
                         & (F.col("actual_green_investment_pct") < 20)).cast("int"))
            .select("donor", "total_projects", "mitigation_rate", "mitigation_sum",
                    "adaptation_rate", "adaptation_sum", "environment_rate",
                    "environment_sum", "biodiversity_rate", "biodiversity_sum",
                    "avg_investment", "total_investment", "avg_climate_score",
                    "actual_green_investment_pct", "high_marker_rate",
                    "marker_reality_gap", "inflation_label", "weighted_gap"))


def donor_inflation_features(clean: DataFrame) -> DataFrame:
    """The reported donor table, without the gap that only the model's label needs."""
    return donor_features(clean).drop("weighted_gap")


def with_model_label(donors: DataFrame) -> DataFrame:
    """Adds ``model_label``, what the donor model learns.

    It is the inflation label.  If fewer than two donors have either of its
    values, donors whose weighted gap lies strictly above the 80th percentile
    count as inflated instead.
    """
    one = donors.agg(F.sum("inflation_label").alias("_positives"), F.count(F.lit(1)).alias("_donors"),
                     F.percentile("weighted_gap", 0.8).alias("_cut"))
    known = F.least("_positives", F.col("_donors") - F.col("_positives")) >= 2
    return (donors.crossJoin(one)
            .withColumn("model_label", F.when(known, F.col("inflation_label"))
                        .otherwise((F.col("weighted_gap") > F.col("_cut")).cast("int")))
            .drop("_positives", "_donors", "_cut"))


def fallback_threshold(donors: DataFrame) -> DataFrame:
    """80th percentile of the marker-reality gap and the labels it gives.

    One row: threshold, donors, donors strictly above it, and whether that
    fallback label still has a single class.  The donor table has one row
    per donor, so the exact percentile is cheap.
    """
    one = donors.agg(F.percentile("marker_reality_gap", 0.8).alias("threshold"),
                     F.count(F.lit(1)).alias("donors"))
    j = donors.crossJoin(one)
    return j.groupBy("threshold", "donors").agg(
        F.count(F.when(F.col("marker_reality_gap") > F.col("threshold"), 1))
        .alias("positives")).withColumn(
        "single_class", (F.col("positives") == 0) | (F.col("positives") == F.col("donors")))


def custom_features(clean: DataFrame) -> DataFrame:
    """Title length, multi-country recipient, recent project.

    ``clean`` must carry RecipientName of the kept raw row.
    """
    return clean.select(
        "ProjectTitle", "USD_Commitment",
        F.length("ProjectTitle").cast("int").alias("title_length"),
        F.coalesce(F.col("RecipientName").contains(",").cast("int"), F.lit(0))
        .alias("multi_country"),
        F.coalesce((F.col("Year") >= 2020).cast("int"), F.lit(0)).alias("recent_project"))


# Reference SQL (DuckDB dialect).
def _cleaned_sql() -> str:
    from claimcheck.operators.clean import cleaning_ctes
    return cleaning_ctes()


def _kw_count_sql(expr: str, params: Params = DEFAULT) -> str:
    return "(" + " + ".join(f"contains({expr}, '{k}')::INT" for k in params.keywords) + ")"


TEXT_FEATURE_CTES = f"""
tf AS (
  SELECT ProjectTitle, USD_Commitment,
    coalesce(ProjectTitle, '') || ' ' || coalesce(ShortDescription, '') AS combined_text,
    CAST(coalesce(ClimateMitigation, 0) + coalesce(ClimateAdaptation, 0)
      + coalesce(Environment, 0) + coalesce(Biodiversity, 0) AS INTEGER) AS total_climate_markers
  FROM cleaned),
tf2 AS (SELECT *, CAST({_kw_count_sql('lower(combined_text)')} AS INTEGER) AS env_score FROM tf)
"""

TEXT_FEATURES_SQL = "WITH " + _cleaned_sql() + "," + TEXT_FEATURE_CTES

_TEXT_FEATURES_SELECT = """
SELECT ProjectTitle, USD_Commitment, combined_text, env_score, total_climate_markers,
  CAST(env_score >= 2 AND total_climate_markers = 0 AS INTEGER) AS text_label
FROM tf2
"""

TEXT_FEATURES_SELECT_SQL = TEXT_FEATURES_SQL + _TEXT_FEATURES_SELECT

LABEL_RATE_SQL = TEXT_FEATURES_SQL + """,
lab AS (""" + _TEXT_FEATURES_SELECT + """)
SELECT count(*) AS rows, count(*) FILTER (WHERE text_label = 1) AS positives,
  coalesce(count(*) FILTER (WHERE text_label = 1) / nullif(count(*), 0), 0.0) AS positive_rate,
  count(*) FILTER (WHERE text_label = 1) = 0
    OR count(*) FILTER (WHERE text_label = 1) = count(*) AS single_class
FROM lab
"""

ANOMALY_FEATURES_SQL = "WITH " + _cleaned_sql() + """,
a AS (
  SELECT ProjectTitle, USD_Commitment,
    (ClimateMitigation + ClimateAdaptation + Environment + Biodiversity) AS t,
    ln(1 + USD_Commitment) AS log_commitment,
    CASE WHEN USD_Disbursement <= -1 THEN 0.0 ELSE ln(1 + USD_Disbursement) END AS log_disbursement,
    (ClimateMitigation + ClimateAdaptation + Environment + Biodiversity) / 4.0 AS climate_score,
    CASE WHEN USD_Commitment > 0 THEN (ClimateMitigation + ClimateAdaptation + Environment
      + Biodiversity) / (USD_Commitment / 1000000.0) ELSE 0.0 END AS marker_investment_ratio,
    0.5 AS year_normalized
  FROM cleaned),
s AS (
  SELECT avg(log_commitment) AS m1, stddev_samp(log_commitment) AS s1,
    avg(climate_score) AS m2, stddev_samp(climate_score) AS s2,
    quantile_cont(USD_Commitment, 0.25) AS q
  FROM a),
f AS (
SELECT ProjectTitle, USD_Commitment, log_commitment, log_disbursement, climate_score,
  marker_investment_ratio,
  coalesce((log_commitment - m1) / nullif(s1, 0), 0.0) AS commitment_zscore,
  coalesce((climate_score - m2) / nullif(s2, 0), 0.0) AS climate_zscore,
  year_normalized,
  CAST(t >= 2 AND USD_Commitment < q AS INTEGER) AS high_marker_low_investment
FROM a, s)
SELECT *, [""" + ", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0.0)"
    for c in ANOMALY_FEATURES) + """] AS scaled_features
FROM f
"""

DONOR_INFLATION_FEATURES_SQL = "WITH " + _cleaned_sql() + """,
g AS (
  SELECT DonorName AS donor, count(*) AS total_projects,
    round_even(avg(ClimateMitigation), 4) AS mitigation_rate,
    round_even(sum(ClimateMitigation)::DOUBLE, 4) AS mitigation_sum,
    round_even(avg(ClimateAdaptation), 4) AS adaptation_rate,
    round_even(sum(ClimateAdaptation)::DOUBLE, 4) AS adaptation_sum,
    round_even(avg(Environment), 4) AS environment_rate,
    round_even(sum(Environment)::DOUBLE, 4) AS environment_sum,
    round_even(avg(Biodiversity), 4) AS biodiversity_rate,
    round_even(sum(Biodiversity)::DOUBLE, 4) AS biodiversity_sum,
    round_even(avg(USD_Commitment), 4) AS avg_investment,
    round_even(sum(CAST(USD_Commitment AS DECIMAL(38,10)))::DOUBLE, 4) AS total_investment,
    round_even(avg(ClimateMitigation + ClimateAdaptation + Environment + Biodiversity), 4)
      AS avg_climate_score
  FROM cleaned GROUP BY DonorName),
h AS (
  SELECT *, total_investment * avg_climate_score / greatest(total_investment, 1.0) * 100
      AS actual_green_investment_pct,
    CASE WHEN mitigation_rate + adaptation_rate + environment_rate + biodiversity_rate >= 2
      THEN 1.0 ELSE 0.0 END AS high_marker_rate
  FROM g)
SELECT donor, total_projects, mitigation_rate, mitigation_sum, adaptation_rate, adaptation_sum,
  environment_rate, environment_sum, biodiversity_rate, biodiversity_sum, avg_investment,
  total_investment, avg_climate_score, actual_green_investment_pct, high_marker_rate,
  avg_climate_score - actual_green_investment_pct / 100 AS marker_reality_gap,
  CAST(high_marker_rate > 0.3 AND actual_green_investment_pct < 20 AS INTEGER) AS inflation_label
FROM h
"""

CUSTOM_FEATURES_SQL = "WITH " + _cleaned_sql() + """
SELECT ProjectTitle, USD_Commitment, CAST(length(ProjectTitle) AS INTEGER) AS title_length,
  coalesce(CAST(contains(RecipientName, ',') AS INTEGER), 0) AS multi_country,
  coalesce(CAST(Year >= 2020 AS INTEGER), 0) AS recent_project
FROM cleaned
"""
