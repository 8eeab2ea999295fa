"""Loan payment schedules for a table of loan requests.

Each request is validated; every valid loan becomes ``term`` monthly rows
through ``explode(sequence(1, term))``, computed in closed form so periods
are independent of each other (no sequential loop).  Amounts are computed
unrounded in double precision, and each is rounded to cents on its own
from its exact binary value, while unrounded balances carry forward.

Totals aggregate the exploded schedule right after the explode: a loan's
rows sit in one partition, so the partial aggregate collapses them to one
row per loan before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import round_money
from tessera.session import work_dir
from tessera.sources.tables import read_table

# Payment types as typed (matched after trimming and lower-casing).
PAYMENT_TYPES = {"аннуитетный": "annuity", "дифференцированный": "differentiated"}
MONEY = "decimal(18,2)"
AMOUNT_COLUMNS = ("opening", "payment", "interest", "principal", "closing")


def load(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "loan_requests")


def payment_kind(col: str = "payment_type") -> Column:
    key = F.lower(F.trim(F.col(col)))
    out = None
    for typed, kind in PAYMENT_TYPES.items():
        out = F.when(key == typed, F.lit(kind)) if out is None else out.when(key == typed, F.lit(kind))
    return out


def validate(loans: DataFrame) -> DataFrame:
    """Adds ``status`` ('ok' or the first failing field) and ``kind``."""
    kind = payment_kind()
    status = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("amount"))
              .when(F.col("rate").isNull() | (F.col("rate") <= 0), F.lit("rate"))
              .when(F.col("term").isNull() | (F.col("term") < 1), F.lit("term"))
              .when(F.col("first_date").isNull(), F.lit("first_date"))
              .when(kind.isNull(), F.lit("payment_type"))
              .otherwise(F.lit("ok")))
    return loans.withColumns({"status": status, "kind": kind})


def loan_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per loan: status 'ok' or the first reason it cannot be scheduled, and its kind."""
    return validate(load(spark, source_dir)).select("loan_id", "status", "kind")


def schedule(valid: DataFrame) -> DataFrame:
    """Unrounded monthly rows for valid loans of both kinds.

    With d(k) = 1 - (1 + r)^-k, an annuity pays P r / d(n) a month and has P d(n - i + 1) / d(n)
    open before payment i.  Both stay exact for very low and finite for very high rates; a rate
    too small to count gives level shares of P.  Differentiated principal is D = P / n and the
    opening balance P - (i - 1) D.
    """
    rows = valid.select("loan_id", "kind", "amount", "first_date",
                        (F.col("rate") / F.lit(1200.0)).alias("r"), F.col("term").alias("n"),
                        F.explode(F.sequence(F.lit(1), F.col("term"))).alias("i"))
    p, r, n, i = F.col("amount"), F.col("r"), F.col("n"), F.col("i")
    share = p / n.cast("double")
    annuity = F.col("kind") == "annuity"

    def discount(periods: Column) -> Column:
        return -F.expm1(-periods.cast("double") * F.log1p(r))

    level = F.coalesce(F.try_divide(p * r, discount(n)), share)
    left = n - i + 1
    opening = F.when(annuity, F.coalesce(p * F.try_divide(discount(left), discount(n)), share * left)).otherwise(
        p - (i - 1).cast("double") * share)
    rows = rows.withColumns({"opening": opening})
    interest = F.col("opening") * r
    payment = F.when(annuity, level).otherwise(share + interest)
    principal = F.when(annuity, level - interest).otherwise(share)
    closing = F.when(annuity & (i == n), F.lit(0.0)).otherwise(F.col("opening") - principal)
    return rows.select(
        "loan_id", "kind", "amount", F.col("i").cast("int").alias("period"),
        F.add_months("first_date", i - 1).alias("payment_date"),
        "opening", payment.alias("payment"), interest.alias("interest"), principal.alias("principal"),
        F.greatest(closing, F.lit(0.0)).alias("closing"))


def rounded(sched: DataFrame) -> DataFrame:
    """Each amount rounded to cents on its own."""
    return sched.select("loan_id", "kind", "amount", "period", "payment_date",
                        *[round_money(c).try_cast(MONEY).alias(c) for c in AMOUNT_COLUMNS])


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate(load(spark, source_dir)).where(F.col("status") == "ok")


def _schedule_of(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    valid = _valid(spark, source_dir).where(F.col("kind") == kind)
    return rounded(schedule(valid)).select("loan_id", "period", "payment_date", *AMOUNT_COLUMNS)


def loan_annuity_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly level-payment schedule of every valid annuity loan."""
    return _schedule_of(spark, source_dir, "annuity")


def loan_differentiated_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly level-principal schedule of every valid differentiated loan."""
    return _schedule_of(spark, source_dir, "differentiated")


def totals(rounded_schedule: DataFrame) -> DataFrame:
    """First payment, exact total of rounded payments and overpayment above the rounded principal."""
    agg = rounded_schedule.groupBy("loan_id", "kind", "amount").agg(
        F.max(F.when(F.col("period") == 1, F.col("payment"))).alias("first_payment"),
        F.sum("payment").alias("total_paid"))
    return agg.select("loan_id", "kind", F.col("first_payment").cast(MONEY).alias("first_payment"),
                      F.col("total_paid").cast(MONEY).alias("total_paid"),
                      (F.col("total_paid") - round_money("amount")).cast(MONEY).alias("overpayment"))


def loan_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid loan: first payment, total paid and overpayment."""
    return totals(rounded(schedule(_valid(spark, source_dir))))


def format_schedule(rounded_schedule: DataFrame) -> DataFrame:
    """Schedule rows as printed: payment date written dd.MM.yyyy."""
    return rounded_schedule.select("loan_id", "kind", "period",
                                   F.date_format("payment_date", "dd.MM.yyyy").alias("date_text"),
                                   *AMOUNT_COLUMNS)


def run_loan_job(spark: SparkSession, loans: DataFrame, target: str) -> DataFrame:
    """Validate, write schedules (partitioned by kind), totals and rejected requests under ``target``."""
    checked = validate(loans)
    checked.where(F.col("status") != "ok").select("loan_id", "status").write.mode("overwrite").parquet(
        f"{target}/rejects")
    sched = rounded(schedule(checked.where(F.col("status") == "ok")))
    format_schedule(sched).write.mode("overwrite").partitionBy("kind").parquet(f"{target}/schedules")
    totals(sched).write.mode("overwrite").parquet(f"{target}/totals")
    return spark.read.parquet(f"{target}/schedules").select(
        "loan_id", "kind", "period", "date_text", *AMOUNT_COLUMNS)


def loan_schedules(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The whole loan job over ``loan_requests``; returns the written schedules."""
    return run_loan_job(spark, load(spark, source_dir), target or work_dir(spark, "loan_job"))


# ------------------------------------------------------------ reference SQL

_VALIDATE_SQL = """
v AS (SELECT *, CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount'
                     WHEN rate IS NULL OR rate <= 0 THEN 'rate'
                     WHEN term IS NULL OR term < 1 THEN 'term'
                     WHEN first_date IS NULL THEN 'first_date'
                     WHEN kind IS NULL THEN 'payment_type' ELSE 'ok' END AS status
      FROM (SELECT *, CASE lower(trim(payment_type)) WHEN 'аннуитетный' THEN 'annuity'
                           WHEN 'дифференцированный' THEN 'differentiated' END AS kind FROM loan_requests))"""
_SCHEDULE_SQL = _VALIDATE_SQL + """,
s AS (SELECT loan_id, kind, amount AS p, rate / 1200.0::DOUBLE AS r, term AS n, first_date, i,
             pow(1.0::DOUBLE + rate / 1200.0::DOUBLE, term) AS g
      FROM v, generate_series(1, term) t(i) WHERE status = 'ok'),
o AS (SELECT *, CASE WHEN i = 1 THEN p
                     WHEN kind = 'annuity' THEN p * (g - pow(1.0::DOUBLE + r, i - 1)) / (g - 1.0::DOUBLE)
                     ELSE p - CAST(i - 1 AS DOUBLE) * (p / CAST(n AS DOUBLE)) END AS opening,
             p * r * g / (g - 1.0::DOUBLE) AS level FROM s),
a AS (SELECT *, opening * r AS interest FROM o),
b AS (SELECT loan_id, kind, p, CAST(i AS INTEGER) AS period, CAST(first_date + to_months(i - 1) AS DATE) AS payment_date,
             opening,
             CASE WHEN kind = 'annuity' THEN level ELSE p / CAST(n AS DOUBLE) + interest END AS payment,
             interest,
             CASE WHEN kind = 'annuity' THEN level - interest ELSE p / CAST(n AS DOUBLE) END AS principal,
             greatest(CASE WHEN kind = 'annuity' AND i = n THEN 0.0::DOUBLE
                           ELSE opening - CASE WHEN kind = 'annuity' THEN level - interest
                                               ELSE p / CAST(n AS DOUBLE) END END, 0.0::DOUBLE) AS closing
      FROM a),
rs AS (SELECT loan_id, kind, p, period, payment_date,
              CAST(printf('%.2f', opening) AS DECIMAL(18,2)) AS opening,
              CAST(printf('%.2f', payment) AS DECIMAL(18,2)) AS payment,
              CAST(printf('%.2f', interest) AS DECIMAL(18,2)) AS interest,
              CAST(printf('%.2f', principal) AS DECIMAL(18,2)) AS principal,
              CAST(printf('%.2f', closing) AS DECIMAL(18,2)) AS closing FROM b)"""

LOAN_VALIDATE_SQL = "WITH " + _VALIDATE_SQL + "\nSELECT loan_id, status, kind FROM v"
LOAN_ANNUITY_SCHEDULE_SQL = ("WITH " + _SCHEDULE_SQL + "\nSELECT loan_id, period, payment_date, opening, payment, "
                             "interest, principal, closing FROM rs WHERE kind = 'annuity'")
LOAN_DIFFERENTIATED_SCHEDULE_SQL = ("WITH " + _SCHEDULE_SQL + "\nSELECT loan_id, period, payment_date, opening, "
                                    "payment, interest, principal, closing FROM rs WHERE kind = 'differentiated'")
LOAN_TOTALS_SQL = "WITH " + _SCHEDULE_SQL + """
SELECT loan_id, kind, CAST(max(CASE WHEN period = 1 THEN payment END) AS DECIMAL(18,2)) AS first_payment,
       CAST(sum(payment) AS DECIMAL(18,2)) AS total_paid,
       CAST(sum(payment) - CAST(printf('%.2f', any_value(p)) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS overpayment
FROM rs GROUP BY loan_id, kind"""
LOAN_SCHEDULES_SQL = "WITH " + _SCHEDULE_SQL + """
SELECT loan_id, kind, period, strftime(payment_date, '%d.%m.%Y') AS date_text, opening, payment, interest,
       principal, closing FROM rs"""


def portfolio_cashflow(rounded_schedule: DataFrame) -> DataFrame:
    """Scheduled payments per calendar month and kind: count, and exact sums of the rounded amounts."""
    return rounded_schedule.groupBy(F.trunc("payment_date", "month").alias("month"), "kind").agg(
        F.count(F.lit(1)).alias("payments"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("payment", "interest", "principal")])


def loan_portfolio_cashflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cash flow of all valid loans: what the book expects to collect, split into interest and principal.

    Aggregated right after the explode, so each loan's periods collapse
    map-side and the shuffle carries months, not payments.
    """
    return portfolio_cashflow(rounded(schedule(_valid(spark, source_dir))))


LOAN_PORTFOLIO_CASHFLOW_SQL = "WITH " + _SCHEDULE_SQL + """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, kind, count(*) AS payments,
       CAST(sum(payment) AS DECIMAL(38,2)) AS payment, CAST(sum(interest) AS DECIMAL(38,2)) AS interest,
       CAST(sum(principal) AS DECIMAL(38,2)) AS principal
FROM rs GROUP BY 1, 2"""
