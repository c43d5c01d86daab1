"""Reconciliation sketches, member linkage, enrollment periods and disenrollment risk.

* ``approx_members_by_plan`` and ``approx_span_length_quantiles`` use
  mergeable sketches (HyperLogLog++, Greenwald-Khanna) so the work is one
  partial aggregation per task plus a small merge, whatever the skew.
* ``duplicate_member_groups`` links members sharing an identification number
  by distributed contraction of their links (``operators.components``).
* ``continuous_enrollment_periods`` merges a member's spans across plans
  (``operators.periods``).
* ``disenrollment_risk_model`` trains a logistic regression on spans active a
  year before the reference date, labelled by whether they ended within six
  months, and scores the spans open on the reference date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.operators import relational as R
from spanwright.operators.components import connected_components
from spanwright.operators.periods import merge_periods
from spanwright.plans import entities as E
from spanwright.plans import jobs
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.sources.tables import Sources

# Relative standard deviation of the distinct-member sketch (well inside 5 %).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_members_by_plan(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct members per plan among the permissive feed's eligible spans."""
    pop = jobs.population_all_spans(spark, location)
    return pop.groupBy("benefit_plan_identifier").agg(
        F.approx_count_distinct("member_identifier", DISTINCT_RSD).alias("members"))


def approx_span_length_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of closed span length in days, per plan."""
    spans = jobs.model_at(spark, location).plan_span.filter(
        F.col("member_benefit_plan_end_date").isNotNull())
    length = F.datediff("member_benefit_plan_end_date", "member_benefit_plan_start_date")
    q = F.percentile_approx(length, [0.5, 0.9], QUANTILE_ACCURACY)
    out = spans.groupBy("benefit_plan_identifier").agg(q.alias("q"))
    return out.select("benefit_plan_identifier", F.col("q")[0].cast("int").alias("p50_days"),
                      F.col("q")[1].cast("int").alias("p90_days"))


def identification_links(other_id: DataFrame) -> DataFrame:
    """Live (member, trimmed number) links with both present; type ignored."""
    rows = other_id.filter(P.not_deleted())
    links = rows.select(C.clean("member_hcc_id").alias("member_identifier"),
                        C.clean("identification_number").alias("number"))
    return links.filter(F.col("member_identifier").isNotNull() & F.col("number").isNotNull())


def duplicate_member_groups(spark: SparkSession, location: str) -> DataFrame:
    """Members linked through shared identification numbers, grouped transitively."""
    links = identification_links(Sources(spark, location).member_other_id)
    labels = connected_components(links, "member_identifier", "number")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    # A very large group is looked up in parts.
    out = R.spread_lookup(labels, sizes, "component", "member_identifier").filter(F.col("group_size").isNotNull())
    return out.select("member_identifier", F.col("component").alias("group_id"), "group_size")


def continuous_enrollment_periods(spark: SparkSession, location: str) -> DataFrame:
    """Each member's conformed spans merged into continuous periods regardless of plan."""
    spans = jobs.model_at(spark, location).plan_span
    periods = merge_periods(spans, "member_identifier", "member_benefit_plan_start_date",
                            "member_benefit_plan_end_date", ["benefit_plan_identifier"])
    return periods.select("member_identifier", "period_start", "period_end", "spans")


# --- disenrollment risk ----------------------------------------------------------------------

HORIZON_MONTHS = 6
TRAINING_OFFSET_MONTHS = 12
NUMBERS = ("tenure_days", "age_years", "age_unknown", "full_scope", "share_of_cost", "prior_spans")
CATEGORIES = ("plan", "status", "gender")


def span_features(spans: DataFrame, members: DataFrame, at: dt.date) -> DataFrame:
    """Features of spans active on ``at``: plan, tenure, age, status, flags and prior spans."""
    at_lit = C.date_lit(at)
    active = spans.filter(P.span_in_window("member_benefit_plan_start_date",
                                           "member_benefit_plan_end_date", at, None))
    prior = spans.filter(F.col("member_benefit_plan_start_date") < at_lit).groupBy(
        "member_identifier").agg(F.count(F.lit(1)).alias("prior_spans"))
    person = members.select("member_identifier", "birth_date", "member_status_code", "gender_code")
    out = active.join(person, "member_identifier").join(prior, "member_identifier", "left")
    age = F.datediff(at_lit, F.col("birth_date")) / F.lit(365.25)
    plausible_age = F.when((age >= 0) & (age <= 120), age)
    return out.select(
        *E.SPAN_KEY, "member_benefit_plan_end_date",
        F.datediff(at_lit, "member_benefit_plan_start_date").cast("double").alias("tenure_days"),
        F.coalesce(plausible_age, F.lit(0.0)).alias("age_years"),
        plausible_age.isNull().cast("double").alias("age_unknown"),
        F.coalesce(F.upper(F.col("full_scope_flag")) == "Y", F.lit(False)).cast("double")
        .alias("full_scope"),
        F.coalesce(F.upper(F.col("share_of_cost_flag")) == "Y", F.lit(False)).cast("double")
        .alias("share_of_cost"),
        F.coalesce(F.col("prior_spans"), F.lit(0)).cast("double").alias("prior_spans"),
        F.coalesce(F.upper(F.col("member_status_code")), F.lit("?")).alias("status"),
        F.coalesce(F.upper(F.col("gender_code")), F.lit("?")).alias("gender"),
        F.upper(F.col("benefit_plan_identifier")).alias("plan"),
    )


def training_set(spans: DataFrame, members: DataFrame, reference_date: dt.date) -> DataFrame:
    """Spans active a year before the reference date, labelled 1 if they ended within six months."""
    at = C.lookback_from(reference_date, TRAINING_OFFSET_MONTHS, "MONTH")
    horizon = C.date_lit(C.lookback_from(at, -HORIZON_MONTHS, "MONTH"))
    end = F.col("member_benefit_plan_end_date")
    label = (end.isNotNull() & (end <= horizon)).cast("double")
    return span_features(spans, members, at).withColumn("label", label)


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep")
                for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORIES],
                            outputCols=[f"{c}_vector" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*NUMBERS, *[f"{c}_vector" for c in CATEGORIES]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def past_examples(model: EnrollmentModel, reference_date: dt.date) -> DataFrame:
    """The training set with members as they were known on the training date.

    Written once to the checkpoint folder, since fitting reads it many times.
    """
    at = C.lookback_from(reference_date, TRAINING_OFFSET_MONTHS, "MONTH")
    then = EnrollmentModel(model.sources, at, at)
    return training_set(then.plan_span, then.member, reference_date).checkpoint()


def fit_risk_model(model: EnrollmentModel, reference_date: dt.date) -> PipelineModel:
    return risk_pipeline().fit(past_examples(model, reference_date))


def save_risk_model(fitted: PipelineModel, path: str) -> None:
    """Keep a fitted model so later runs can score without training."""
    fitted.write().overwrite().save(path)


def load_risk_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def held_out_auc(model: EnrollmentModel, reference_date: dt.date, folds: int = 5) -> float:
    """Area under the ROC curve on members held out of training (by hash of member id)."""
    data = past_examples(model, reference_date)
    fold = F.pmod(F.xxhash64("member_identifier"), F.lit(folds))
    train, test = data.filter(fold != 0), data.filter(fold == 0)
    fitted = risk_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(fitted.transform(test))


def risk_score(fitted: PipelineModel) -> Column:
    """The fitted model's probability as a column expression over ``span_features``.

    Weights are read from the model here, so scoring sends no fitted object to the tasks.
    """
    regression = fitted.stages[-1]
    weights = iter(regression.coefficients.toArray().tolist())
    margin = F.lit(float(regression.intercept))
    for name in NUMBERS:
        margin = margin + F.col(name) * F.lit(next(weights))
    for name, indexer in zip(CATEGORIES, fitted.stages):
        known = {label: next(weights) for label in indexer.labels}
        unseen = F.lit(next(weights))
        if known:
            table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
            unseen = F.coalesce(F.try_element_at(table, F.col(name)), unseen)
        margin = margin + unseen
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_open_spans(model: EnrollmentModel, fitted: PipelineModel,
                     reference_date: dt.date) -> DataFrame:
    """Probability that each span open on the reference date ends within six months."""
    spans = model.plan_span.filter(
        (F.col("member_benefit_plan_start_date") <= C.date_lit(reference_date))
        & (F.col("member_benefit_plan_end_date").isNull()
           | (F.col("member_benefit_plan_end_date") > C.date_lit(reference_date))))
    return span_features(spans, model.member, reference_date).select(
        *E.SPAN_KEY, "tenure_days", risk_score(fitted).alias("risk_score"))


def disenrollment_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Risk that each open coverage span ends within six months of the reference date."""
    model = jobs.model_at(spark, location)
    fitted = fit_risk_model(model, DEFAULT_DATE)
    return score_open_spans(model, fitted, DEFAULT_DATE)


REFERENCE_SQL: dict[str, str] = {
}
