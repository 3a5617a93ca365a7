"""Learned and fitted reports: arrears risk and revenue forecasts.

Both are fitted with Spark's own distributed tools: the risk model is a
Spark ML logistic regression over per-student features, the forecast a
per-unit least-squares trend computed with the ``regr_*`` aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import TOTAL_TYPE, month_text, sum0
from tallyspark.plans.bill_analytics import current_bills
from tallyspark.rules import UNPAID_WORD
from tallyspark.session import work_dir
from tallyspark.sources.tables import written

STUDENT_FEATURES = (
    "bills",
    "unpaid_share",
    "late_share",
    "avg_days_late",
    "log_billed",
    "log_outstanding",
)


def student_features(bills: DataFrame) -> DataFrame:
    """Per student: billing volume and payment behaviour over the given bills."""
    days = F.datediff(F.col("payment_date"), F.col("due_date"))
    unpaid = (F.col("unpaid_flag") == UNPAID_WORD).cast("double")
    late = F.when(days.isNotNull(), (days > 0).cast("double"))
    agg = bills.filter(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.count(F.lit(1)).cast("double").alias("bills"),
        F.avg(F.coalesce(unpaid, F.lit(0.0))).alias("unpaid_share"),
        F.coalesce(F.avg(late), F.lit(0.0)).alias("late_share"),
        F.coalesce(F.avg(F.when(days > 0, days)), F.lit(0.0)).cast("double").alias("avg_days_late"),
        F.log1p(F.coalesce(F.sum("total"), F.lit(0)).cast("double")).alias("log_billed"),
        F.log1p(F.coalesce(F.sum("outstanding"), F.lit(0)).cast("double")).alias("log_outstanding"),
    )
    return agg


def _years(bills: DataFrame) -> list[str]:
    # One row per academic year in the data: a handful of values.
    rows = bills.filter(F.col("academic_year").isNotNull()).select("academic_year").distinct().collect()
    return sorted(r[0] for r in rows)


def risk_training_set(current: DataFrame, feature_year: str, label_year: str) -> DataFrame:
    """Features from one academic year, labelled by arrears in the next."""
    feats = student_features(current.filter(F.col("academic_year") == feature_year))
    labels = (
        current.filter(F.col("academic_year") == label_year)
        .filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.max((F.col("unpaid_flag") == UNPAID_WORD).cast("double")).alias("label"))
        .fillna({"label": 0.0})
    )
    return feats.join(labels, "student_id")


def latest_year_bills(current: DataFrame) -> DataFrame:
    """Each student's bills of the last academic year they were billed in; undated bills if there are no others."""
    last = current.groupBy("student_id").agg(F.max("academic_year").alias("_last_year"))
    joined = current.join(last, "student_id")
    return joined.filter(F.col("academic_year").eqNullSafe(F.col("_last_year"))).drop("_last_year")


def risk_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=list(STUDENT_FEATURES), outputCol="_raw_features")
    scale = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assemble, scale, model])


def arrears_risk_model(bills: DataFrame) -> DataFrame:
    """Score every open bill with its student's learned risk of falling into arrears.

    Bills are taken in their current state.  The model learns, across
    students, how one academic year's billing behaviour predicts having an
    unpaid bill in the next year; each open bill is then scored with its
    student's features from the latest year that student was billed in.
    ``risk`` is the predicted probability.
    """
    # Training and scoring read the current bills several times.
    current = written(current_bills(bills), work_dir(bills.sparkSession, "risk-bills"))
    years = _years(current)
    if len(years) < 2:
        raise ValueError("the risk model needs bills from at least two academic years")
    train = risk_training_set(current, years[-2], years[-1])
    model = risk_pipeline().fit(train)
    latest = student_features(latest_year_bills(current))
    scored = model.transform(latest).select(
        "student_id", vector_to_array("probability")[1].alias("risk")
    )
    open_bills = current.filter(
        (F.col("unpaid_flag") == UNPAID_WORD) & F.col("student_id").isNotNull()
    )
    return open_bills.join(scored, "student_id").select(
        "student_id",
        "student_name",
        "unit",
        "bill_name",
        "due_date",
        "outstanding",
        "risk",
        "src_file",
        "src_row",
    )


def monthly_revenue_forecast(ledger: DataFrame, horizon: int = 3) -> DataFrame:
    """Credit per unit for the ``horizon`` months after the last observed one.

    A least-squares line through each unit's monthly credit (month index
    against credit), computed with ``regr_slope`` and ``regr_intercept``;
    history rows carry the observed credit, forecast rows the trend value.
    """
    dated = ledger.filter(F.col("unit").isNotNull() & F.col("txn_date").isNotNull())
    monthly = dated.groupBy("unit", F.trunc("txn_date", "month").alias("month_start")).agg(
        sum0("credit").alias("credit")
    )
    first = F.min("month_start").over(Window.partitionBy("unit"))
    indexed = monthly.withColumn("t", F.months_between("month_start", first).cast("double"))
    fit = indexed.groupBy("unit").agg(
        F.regr_slope(F.col("credit").cast("double"), "t").alias("slope"),
        F.regr_intercept(F.col("credit").cast("double"), "t").alias("intercept"),
        F.max("t").alias("last_t"),
        F.min("month_start").alias("first_month"),
        F.count(F.lit(1)).alias("history_months"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.col("last_t") + F.col("step")
    forecast = steps.select(
        "unit",
        month_text(F.add_months("first_month", t.cast("int"))).alias("month"),
        F.coalesce(F.col("intercept") + F.col("slope") * t, F.lit(0.0))
        .cast(TOTAL_TYPE)
        .alias("credit"),
        F.lit("forecast").alias("kind"),
        "history_months",
    )
    history = indexed.join(fit.select("unit", "history_months"), "unit").select(
        "unit",
        month_text(F.col("month_start")).alias("month"),
        F.col("credit").cast(TOTAL_TYPE).alias("credit"),
        F.lit("history").alias("kind"),
        "history_months",
    )
    return history.unionByName(forecast)
