"""Logistic regression on patient features, trained on count-weighted feature combinations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions import cohorts
from caseload.functions.sqltext import literal
from caseload.operators.rows import create_local_df
from caseload.sources import scratch

# Inclusive lower edges of the age bins. They include the boundaries of the reports' age bands.
AGE_BIN_EDGES = (1, 5, 10, 17, 30, 40, 50, 60, 70, 80, 90)


@dataclass(frozen=True)
class FeatureSpec:
    """Model features: age group, sex, selected flags and, optionally, onset month.

    Each is encoded as 0/1 indicators. Null or unseen values encode as zeros, so no row is dropped.
    """

    flags: Sequence[str]
    onset_month: bool = False

    def cell(self) -> list[Column]:
        """Return the compact feature columns used to group cases."""
        age_years = cohorts.age_in_years()
        age_group = F.when(
            age_years.isNotNull(),
            sum((age_years >= edge).cast("int") for edge in AGE_BIN_EDGES),
        )
        month = F.month("dt_sin_pri") if self.onset_month else F.lit(None).cast("int")
        return [
            age_group.alias("age_group"),
            F.when(F.col("cs_sexo").isin(*self._sexes()), F.col("cs_sexo")).alias(
                "sex"
            ),
            cohorts.flag_mask(self.flags).alias("flags"),
            month.alias("month"),
        ]

    def vector(self) -> Column:
        """Encode the columns produced by `cell` as a vector of 0/1 indicators."""
        indicators = [
            *(f"age_group <=> {group}" for group in range(len(AGE_BIN_EDGES) + 1)),
            *(f"sex <=> {literal(sex)}" for sex in self._sexes()),
            *(f"getbit(flags, {bit})" for bit in range(len(self.flags))),
            *(f"month <=> {month}" for month in range(1, 13) if self.onset_month),
        ]
        return array_to_vector(
            F.expr(f"array({', '.join(f'double({i})' for i in indicators)})")
        )

    @staticmethod
    def _sexes() -> list[str]:
        return list(dictionary.CODE_LABELS["cs_sexo"].values())


def count_feature_combinations(
    cases: DataFrame, feature_spec: FeatureSpec, label: Column, *extra_aggs: Column
) -> DataFrame:
    """Count cases per feature combination and `label` as `weight`, materialised for training."""
    grouped = cases.groupBy(*feature_spec.cell(), label.cast("int").alias("label"))
    return scratch.materialize(
        grouped.agg(F.count("*").alias("weight"), *extra_aggs), "cells"
    )


def fit(
    counts_df: DataFrame, feature_spec: FeatureSpec, classes: int = 2
) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression for labels 0 to `classes` - 1.

    Each class gets a pseudo-observation with weight 0.5 and all-zero features, so a class missing
    from the training data gets a small probability instead of breaking the fit.
    """
    prior_rows = [
        {"label": label, "weight": 0.5, "flags": 0} for label in range(classes)
    ]
    training_df = counts_df.unionByName(
        create_local_df(
            counts_df.sparkSession, prior_rows, "label int, weight double, flags int"
        ),
        allowMissingColumns=True,
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    return estimator.fit(
        training_df.select(feature_spec.vector().alias("features"), "label", "weight")
    )


def with_probabilities(
    df: DataFrame, feature_spec: FeatureSpec, model: LogisticRegressionModel
) -> DataFrame:
    """Add a per-class `probability` array. `df` must have the `feature_spec.cell()` columns."""
    scored_df = model.transform(df.withColumn("features", feature_spec.vector()))
    return scored_df.select(
        *df.columns, vector_to_array("probability").alias("probability")
    )
