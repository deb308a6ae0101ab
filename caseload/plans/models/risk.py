"""Predict death, ICU admission and diagnosis from features available at admission.

Models use a temporal train/test split to mirror real use: they are trained on cases with symptom
onset before a cutoff date and evaluated on cases with onset on or after it.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import COMORBIDITIES, DIAGNOSES, SYMPTOMS, UNSPECIFIED
from caseload.functions import cohorts, dates
from caseload.operators import skew
from caseload.plans.models import classifier
from caseload.plans.models.classifier import FeatureSpec
from caseload.sources import scratch

log = logging.getLogger(__name__)

SCORING_START_DATE = date(2023, 7, 1)
ADMISSION_FEATURES = FeatureSpec(SYMPTOMS + COMORBIDITIES)
SEASONAL_FEATURES = FeatureSpec(SYMPTOMS + COMORBIDITIES, onset_month=True)
DIAGNOSIS_CLASSES = tuple(label for label in DIAGNOSES if label != UNSPECIFIED)


@dataclass(frozen=True)
class PredictionResult:
    """Scored cases, and evaluation metrics computed on those with a known label."""

    scores: DataFrame
    quality: dict[str, float | None]


def train_risk_model(cases: DataFrame, label: Column, model_path: str) -> None:
    """Train a binary classifier on the cases with a non-null label and save the model."""
    counts_df = classifier.count_feature_combinations(
        cases.filter(label.isNotNull()), ADMISSION_FEATURES, label
    )
    classifier.fit(counts_df, ADMISSION_FEATURES).write().overwrite().save(model_path)


def score_risk(
    cases: DataFrame, model_path: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `passthrough_cols` and each case's `risk` from a saved model, without a shuffle."""
    features_df = cases.select(
        F.struct(*passthrough_cols).alias("kept"), *ADMISSION_FEATURES.cell()
    )
    model = LogisticRegressionModel.load(model_path)
    scored_df = classifier.with_probabilities(features_df, ADMISSION_FEATURES, model)
    return scored_df.select("kept.*", F.col("probability")[1].alias("risk"))


def evaluate_risk_scores(
    scores_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute the ROC AUC, the mean predicted risk and the observed positive rate.

    The AUC is exact: the fraction of positive-negative pairs in which the positive has the higher
    risk, with ties counted as half. Cases with a null label are excluded.
    """
    risk_counts_df = (
        scores_df.filter(F.col(label_col).isNotNull())
        .groupBy(F.lit(0).alias("curve"), "risk")
        .agg(
            F.count_if(F.col(label_col)).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
        )
    )
    risk_counts_df, row_count = scratch.materialize_with_count(risk_counts_df, "risks")
    hot_keys = skew.detect_hot_keys(risk_counts_df, ["curve"], row_count)
    cumulative_df = skew.with_window_columns(
        risk_counts_df, ["curve"], ["risk"], {"no_so_far": F.col("no")}, hot=hot_keys
    )
    return (
        cumulative_df.selectExpr(
            "coalesce(sum(yes + no), 0) AS cases",
            "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc",
            "sum(risk * (yes + no)) / sum(yes + no) AS mean_risk",
            "sum(yes) / sum(yes + no) AS observed_share",
        )
        .first()
        .asDict()
    )


def _train_and_score(
    cases: DataFrame, label: Column, label_name: str, model_path: str, start: date
) -> PredictionResult:
    is_holdout = F.col("dt_sin_pri") >= dates.date_literal(start)
    train_risk_model(cases.filter(~is_holdout), label, model_path)
    scores_df = score_risk(
        cases.filter(is_holdout), model_path, "src_seq", label.alias(label_name)
    )
    metrics = evaluate_risk_scores(scores_df, label_name)
    log.info("Predicting %s from %s on: %s", label_name, start, metrics)
    return PredictionResult(scores_df.select("src_seq", "risk", label_name), metrics)


def predict_death_risk(
    cases: DataFrame, model_path: str, start: date = SCORING_START_DATE
) -> PredictionResult:
    """Predict the risk of death for cases from `start` on, training on earlier closed cases."""
    died = F.when(cohorts.has_outcome(), cohorts.died())
    return _train_and_score(cases, died, "died", model_path, start)


def predict_icu_need(
    cases: DataFrame, model_path: str, start: date = SCORING_START_DATE
) -> PredictionResult:
    """Predict ICU admission probability for cases from `start` on, training on earlier cases."""
    return _train_and_score(cases, F.col("uti"), "uti", model_path, start)


def infer_diagnosis(
    cases: DataFrame, test_start: date = SCORING_START_DATE
) -> PredictionResult:
    """Predict the most likely diagnosis for every case, with its probability.

    The `split` column distinguishes the `unclassified` cases, which the predictions are intended
    for, from those used for training (`train`) and evaluation (`test`).
    """
    class_labels = F.lit(list(DIAGNOSIS_CLASSES))
    label_index = F.nullifzero(F.array_position(class_labels, F.col("classi_fin"))) - 1
    split = (
        F.when(label_index.isNull(), "unclassified")
        .when(F.col("dt_sin_pri") >= dates.date_literal(test_start), "test")
        .otherwise("train")
    )
    counts_df = classifier.count_feature_combinations(
        cases.filter(split == "train"), SEASONAL_FEATURES, label_index
    )
    features_df = cases.select(
        "src_seq", split.alias("split"), "classi_fin", *SEASONAL_FEATURES.cell()
    )
    if counts_df.isEmpty():
        scored_df = features_df.withColumn(
            "probability", F.lit(None).cast("array<double>")
        )
    else:
        model = classifier.fit(
            counts_df, SEASONAL_FEATURES, classes=len(DIAGNOSIS_CLASSES)
        )
        scored_df = classifier.with_probabilities(features_df, SEASONAL_FEATURES, model)

    confidence = F.array_max("probability")
    argmax_position = F.array_position("probability", confidence).cast("int")
    predictions_df = scored_df.withColumns(
        {
            "predicted": F.element_at(class_labels, argmax_position),
            "confidence": confidence,
        }
    )
    metrics = _evaluate_accuracy(predictions_df.filter("split = 'test'"))
    log.info("Inferring diagnoses, judged from %s on: %s", test_start, metrics)
    return PredictionResult(
        predictions_df.select("src_seq", "split", "predicted", "confidence"), metrics
    )


def _evaluate_accuracy(test_df: DataFrame) -> dict[str, float | None]:
    """Compute the prediction accuracy and the majority-class baseline."""
    class_counts_df = test_df.groupBy("classi_fin").agg(
        F.count("*").alias("cases"), F.expr("count_if(predicted = classi_fin) AS hits")
    )
    return (
        class_counts_df.selectExpr(
            "coalesce(sum(cases), 0) AS cases",
            "sum(hits) / sum(cases) AS accuracy",
            "max(cases) / sum(cases) AS commonest_share",
        )
        .first()
        .asDict()
    )
