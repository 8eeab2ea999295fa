"""Bank-customer churn exploration and a churn model.

Rates and counts are single grouped aggregates.  Distribution views
(histogram, box statistics, density) use the distributed operators in
``tessera.operators.stats``: with only two churn classes, a class holds up
to 80% of all rows, so nothing here buffers a class in one task.
"""

from __future__ import annotations

import logging
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import band, map_values
from tessera.operators.segments import segment_rates
from tessera.operators.stats import auto_histogram, box_stats, gaussian_kde
from tessera.session import work_dir
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

# Three-letter ISO codes of the bank's countries, for a choropleth.
ISO_CODES = {"France": "FRA", "Germany": "DEU", "Spain": "ESP"}
# Credit-score bands: below 300 Deep, then each lower edge and its name.
SCORE_EDGES = (300, 500, 601, 661, 781, 851)
SCORE_BANDS = ("Deep", "Very_Poor", "Poor", "Fair", "Good", "Excellent", "Top")
SHOWN_BANDS = SCORE_BANDS[1:]
CLASS_LABELS = {0: "loyal", 1: "exited"}
FEATURES_NUMERIC = ("CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard",
                    "IsActiveMember", "EstimatedSalary")
FEATURES_CATEGORICAL = ("Geography", "Gender")
SEGMENT_ATTRIBUTES = ("Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember", "Tenure", "score_band", "age_from")


def load(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "bank_customers")


def churn_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and percentage of loyal (0) and exited (1) customers, labelled by value."""
    df = load(spark, source_dir).where(F.col("Exited").isNotNull())
    counts = df.groupBy(F.col("Exited").alias("exited")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    labels = F.create_map(*[x for k, v in CLASS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return counts.select("exited", F.try_element_at(labels, F.col("exited")).alias("label"), "n",
                         (F.lit(100.0) * F.col("n") / total).alias("pct"))


def churn_balance_histogram(spark: SparkSession, source_dir: str, threshold: float = 2500.0) -> DataFrame:
    """Balances above ``threshold`` on shared automatic bins, counted per churn class."""
    df = load(spark, source_dir).where(F.col("Balance") > threshold)
    h = auto_histogram(df.withColumn("exited", F.col("Exited")), "Balance", hue="exited")
    return h.select("bin", "exited", "lower", "upper", "n")


def churn_balance_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box statistics of balance per churn class over all rows, zero balances included."""
    df = load(spark, source_dir).withColumn("exited", F.col("Exited"))
    return box_stats(df, "Balance", ["exited"])


def churn_age_density(spark: SparkSession, source_dir: str, grid: int = 200) -> DataFrame:
    """Gaussian density of age per churn class on a ``grid``-point grid."""
    df = load(spark, source_dir).withColumn("exited", F.col("Exited"))
    return gaussian_kde(df, "Age", ["exited"], grid)


def churn_salary_vs_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary and credit-score points with the churn class, for a scatter chart."""
    df = load(spark, source_dir)
    return df.where(F.col("EstimatedSalary").isNotNull() & F.col("CreditScore").isNotNull()).select(
        "RowNumber", "EstimatedSalary", "CreditScore", "Exited")


def churn_rate_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate and row count per gender as stored."""
    df = load(spark, source_dir).where(F.col("Gender").isNotNull())
    return df.groupBy("Gender").agg(F.count(F.lit(1)).alias("n"), F.avg("Exited").alias("churn_rate"))


def churn_rate_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate and 2-decimal percentage per country as stored, with its ISO code."""
    df = load(spark, source_dir).where(F.col("Geography").isNotNull())
    agg = df.groupBy("Geography").agg(F.avg("Exited").alias("churn_rate"))
    return agg.select("Geography", "churn_rate",
                      F.round(F.lit(100.0) * F.col("churn_rate"), 2).alias("churn_pct"),
                      map_values("Geography", ISO_CODES).alias("iso_code"))


def churn_counts_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counts by number of products and by activity, split by churn class."""
    df = load(spark, source_dir)
    parts = []
    for segment in ("NumOfProducts", "IsActiveMember"):
        parts.append(df.where(F.col(segment).isNotNull()).groupBy(
            F.lit(segment).alias("segment"), F.col(segment).alias("value"), F.col("Exited").alias("exited"))
            .agg(F.count(F.lit(1)).alias("n")))
    return parts[0].unionByName(parts[1])


def churn_score_tenure_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per credit-score band and tenure; all six named bands always appear.

    The (band x tenure) grid is built from one aggregated row holding the
    distinct tenures, so it needs no join of two tables.
    """
    df = load(spark, source_dir).where(F.col("CreditScore").isNotNull())
    banded = df.withColumn("band", band("CreditScore", SCORE_EDGES, SCORE_BANDS))
    rates = (banded.where(F.col("Tenure").isNotNull()).groupBy("band", F.col("Tenure").alias("tenure"))
             .agg(F.avg("Exited").alias("churn_rate")))
    tenures = banded.agg(F.array_sort(F.collect_set("Tenure")).alias("tenures"))
    shown = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(i).alias("band_order"))
                      for i, b in enumerate(SHOWN_BANDS, start=1)])
    grid = tenures.select(F.inline(shown), F.explode("tenures").alias("tenure"))
    return grid.join(rates, ["band", "tenure"], "left").select("band", "band_order", "tenure", "churn_rate")


def churn_risk_segments(spark: SparkSession, source_dir: str, least: int = 100) -> DataFrame:
    """Churn rate of every customer group set by up to three attributes, and its gain over broader groups.

    Groups below ``least`` customers are left out: their rates say little.
    """
    customers = load(spark, source_dir).withColumns({
        "score_band": band("CreditScore", SCORE_EDGES, SCORE_BANDS), "age_from": (F.floor(F.col("Age") / 10) * 10).cast("int")})
    return segment_rates(customers, SEGMENT_ATTRIBUTES, "Exited", least=least).withColumnsRenamed(
        {"size": "customers", "hits": "exited", "rate": "churn_rate"})


# ------------------------------------------------------------------- model

def churn_features(df: DataFrame) -> DataFrame:
    """Model inputs: numeric attributes and normalised country and gender (no names or ids)."""
    return df.select(
        "RowNumber", F.col("Exited").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES_NUMERIC],
        *[F.coalesce(F.lower(F.trim(c)), F.lit("unknown")).alias(c) for c in FEATURES_CATEGORICAL])


def fit_churn_model(train: DataFrame, seed: int = 7):
    """Gradient-boosted trees over imputed numerics and indexed categories."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    imputed = [f"{c}_f" for c in FEATURES_NUMERIC]
    stages = [
        Imputer(inputCols=list(FEATURES_NUMERIC), outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=list(FEATURES_CATEGORICAL),
                      outputCols=[f"{c}_i" for c in FEATURES_CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES_CATEGORICAL],
                      outputCols=[f"{c}_v" for c in FEATURES_CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + [f"{c}_v" for c in FEATURES_CATEGORICAL],
                        outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, seed=seed),
    ]
    return Pipeline(stages=stages).fit(train)


def holdout_auc(scored: DataFrame, score: str, label: str) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def save_model_report(spark: SparkSession, model, target: str, auc: float) -> None:
    """Save the fitted pipeline and a one-row metrics table beside it."""
    model.write().overwrite().save(f"{target}/model")
    spark.createDataFrame([(auc,)], "holdout_auc double").write.mode("overwrite").json(f"{target}/metrics")


def churn_model(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Fit on rows with RowNumber % 5 != 0, score the rest with the churn probability."""
    from pyspark.ml.functions import vector_to_array

    target = target or work_dir(spark, "churn_model")
    feats = churn_features(load(spark, source_dir))
    holdout = F.col("RowNumber") % 5 == 0
    model = fit_churn_model(feats.where(~holdout & F.col("label").isNotNull()))
    scored = model.transform(feats.where(holdout))
    scored = scored.withColumn("p_exit", vector_to_array("probability").getItem(1))
    auc = holdout_auc(scored.where(F.col("label").isNotNull()), "p_exit", "label")
    save_model_report(spark, model, target, auc)
    log.info("churn model holdout AUC %.4f", auc)
    return scored.select("RowNumber", "p_exit")


# ------------------------------------------------------------ reference SQL

CHURN_SHARE_SQL = """
SELECT Exited AS exited, CASE Exited WHEN 0 THEN 'loyal' WHEN 1 THEN 'exited' END AS label, count(*) AS n,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM bank_customers WHERE Exited IS NOT NULL) AS pct
FROM bank_customers WHERE Exited IS NOT NULL GROUP BY Exited"""
CHURN_BALANCE_HISTOGRAM_SQL = """
WITH v AS (SELECT Balance AS x, Exited AS exited FROM bank_customers WHERE Balance > 2500),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) - min(x) AS r,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT *, least(greatest(2.0::DOUBLE * (q3 - q1) / pow(n, 1.0::DOUBLE / 3.0::DOUBLE),
                              r / sqrt(n) / 2.0::DOUBLE), r / (log2(n) + 1.0::DOUBLE)) AS width FROM s),
b AS (SELECT *, CASE WHEN r = 0 THEN 1 ELSE greatest(1, CAST(ceil(r / width) AS INTEGER)) END AS bins FROM w),
e AS (SELECT CAST(i AS INTEGER) AS bin, bins, lo + (i - 1) * r / bins AS lower, lo + i * r / bins AS upper
      FROM b, generate_series(1, bins) g(i)),
c AS (SELECT e.bin, v.exited, count(*) AS n FROM v JOIN e
        ON v.x >= e.lower AND (v.x < e.upper OR e.bin = e.bins) GROUP BY e.bin, v.exited)
SELECT e.bin, k.exited, e.lower, e.upper, coalesce(c.n, 0) AS n
FROM e CROSS JOIN (SELECT DISTINCT exited FROM v) k
LEFT JOIN c ON c.bin = e.bin AND c.exited IS NOT DISTINCT FROM k.exited"""
CHURN_BALANCE_BOX_SQL = """
WITH v AS (SELECT Exited AS exited, Balance AS x FROM bank_customers WHERE Balance IS NOT NULL),
q AS (SELECT exited, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY exited)
SELECT v.exited, count(*) AS n, min(x) AS minimum, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3, max(x) AS maximum,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q ON v.exited IS NOT DISTINCT FROM q.exited GROUP BY v.exited"""
CHURN_AGE_DENSITY_SQL = """
WITH v AS (SELECT Exited AS exited, CAST(Age AS DOUBLE) AS x FROM bank_customers WHERE Age IS NOT NULL),
s AS (SELECT exited, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM v GROUP BY exited
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT exited, n, h, CAST(i AS INTEGER) AS point,
             (mn - 3 * h) + (i - 1) * (((mx + 3 * h) - (mn - 3 * h)) / 199.0::DOUBLE) AS x
      FROM h, generate_series(1, 200) t(i))
SELECT g.exited, g.point, g.x,
       sum(exp(-(((g.x - v.x) / g.h) * ((g.x - v.x) / g.h)) / 2.0)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.exited IS NOT DISTINCT FROM g.exited GROUP BY g.exited, g.point, g.x, g.n, g.h"""
CHURN_SALARY_VS_SCORE_SQL = """
SELECT RowNumber, EstimatedSalary, CreditScore, Exited FROM bank_customers
WHERE EstimatedSalary IS NOT NULL AND CreditScore IS NOT NULL"""
CHURN_RATE_BY_GENDER_SQL = """
SELECT Gender, count(*) AS n, avg(Exited) AS churn_rate FROM bank_customers WHERE Gender IS NOT NULL
GROUP BY Gender"""
CHURN_RATE_BY_GEOGRAPHY_SQL = """
SELECT Geography, avg(Exited) AS churn_rate, round(100.0::DOUBLE * avg(Exited), 2) AS churn_pct,
       CASE Geography WHEN 'France' THEN 'FRA' WHEN 'Germany' THEN 'DEU' WHEN 'Spain' THEN 'ESP' END AS iso_code
FROM bank_customers WHERE Geography IS NOT NULL GROUP BY Geography"""
CHURN_COUNTS_BY_SEGMENT_SQL = """
SELECT 'NumOfProducts' AS segment, NumOfProducts AS value, Exited AS exited, count(*) AS n
FROM bank_customers WHERE NumOfProducts IS NOT NULL GROUP BY NumOfProducts, Exited
UNION ALL
SELECT 'IsActiveMember', IsActiveMember, Exited, count(*)
FROM bank_customers WHERE IsActiveMember IS NOT NULL GROUP BY IsActiveMember, Exited"""
CHURN_SCORE_TENURE_MATRIX_SQL = """
WITH b AS (SELECT CASE WHEN CreditScore < 300 THEN 'Deep' WHEN CreditScore < 500 THEN 'Very_Poor'
                       WHEN CreditScore < 601 THEN 'Poor' WHEN CreditScore < 661 THEN 'Fair'
                       WHEN CreditScore < 781 THEN 'Good' WHEN CreditScore < 851 THEN 'Excellent'
                       ELSE 'Top' END AS band, Tenure, Exited
           FROM bank_customers WHERE CreditScore IS NOT NULL),
t AS (SELECT DISTINCT Tenure FROM b WHERE Tenure IS NOT NULL),
bands AS (SELECT * FROM (VALUES ('Very_Poor', 1), ('Poor', 2), ('Fair', 3), ('Good', 4), ('Excellent', 5),
                                ('Top', 6)) v(band, band_order)),
r AS (SELECT band, Tenure, avg(Exited) AS churn_rate FROM b WHERE Tenure IS NOT NULL GROUP BY band, Tenure)
SELECT bands.band, CAST(bands.band_order AS INTEGER) AS band_order, t.Tenure AS tenure, r.churn_rate
FROM bands CROSS JOIN t LEFT JOIN r ON r.band = bands.band AND r.Tenure = t.Tenure"""


def churn_score_tenure_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The band-by-tenure churn-rate matrix in wide form: one row per named band, one column per tenure.

    Tenure columns are the distinct tenures of banded rows (a small,
    calendar-like set collected once); bands without rows still appear.
    """
    from tessera.operators.profile import pivot_mean

    df = load(spark, source_dir).where(F.col("CreditScore").isNotNull())
    banded = df.withColumn("band", band("CreditScore", SCORE_EDGES, SCORE_BANDS))
    tenures = sorted(r[0] for r in banded.where(F.col("Tenure").isNotNull()).select("Tenure").distinct().collect())
    order = spark.createDataFrame([(b, i) for i, b in enumerate(SHOWN_BANDS, start=1)], "band string, order int")
    wide = pivot_mean(banded.where(F.col("Tenure").isNotNull()), "band", "Tenure", "Exited", tenures, order)
    return wide.select("band", *[F.col(str(t)).alias(f"tenure_{t}") for t in tenures])


def churn_rate_by_age_band(spark: SparkSession, source_dir: str, width: int = 10) -> DataFrame:
    """Churn rate per ``width``-year age band (labelled by its first age) and country as stored."""
    df = load(spark, source_dir).where(F.col("Age").isNotNull())
    start = (F.floor(F.col("Age") / F.lit(width)) * F.lit(width)).cast("int")
    return df.groupBy(start.alias("age_from"), "Geography").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Exited").alias("churn_rate"))


CHURN_RATE_BY_AGE_BAND_SQL = """
SELECT CAST(floor(Age / 10) * 10 AS INTEGER) AS age_from, Geography, count(*) AS n, avg(Exited) AS churn_rate
FROM bank_customers WHERE Age IS NOT NULL GROUP BY 1, 2"""


def _segments_sql() -> str:
    names = ", ".join(SEGMENT_ATTRIBUTES)
    sets = ", ".join(f"({', '.join(c)})" for k in range(4) for c in combinations(SEGMENT_ATTRIBUTES, k))
    cases = " ".join(f"WHEN CreditScore < {edge} THEN '{name}'" for edge, name in zip(SCORE_EDGES, SCORE_BANDS[:-1], strict=True))
    unset = " + ".join(f"CAST({name} IS NOT NULL AS INTEGER)" for name in SEGMENT_ATTRIBUTES)
    within = " AND ".join(f"(b.{name} IS NULL OR b.{name} = s.{name})" for name in SEGMENT_ATTRIBUTES)
    return f"""
WITH c AS (SELECT * EXCLUDE (Age), CAST(floor(Age / 10) * 10 AS INTEGER) AS age_from,
                  CASE WHEN CreditScore IS NULL THEN NULL {cases} ELSE '{SCORE_BANDS[-1]}' END AS score_band FROM bank_customers),
s AS (SELECT {names}, count(*) AS customers, count(*) FILTER (WHERE Exited = 1) AS exited,
             count(*) FILTER (WHERE Exited = 1) / count(*) AS churn_rate, {unset} AS depth
      FROM c GROUP BY GROUPING SETS ({sets})
      HAVING count(*) >= 100 AND bit_count(GROUPING({names})) + {unset} = {len(SEGMENT_ATTRIBUTES)})
SELECT s.* EXCLUDE (depth), s.churn_rate - (SELECT max(b.churn_rate) FROM s b WHERE b.depth = s.depth - 1 AND {within}) AS gain
FROM s WHERE depth > 0"""


CHURN_RISK_SEGMENTS_SQL = _segments_sql()
