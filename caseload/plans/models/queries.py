"""Entry points that run the models on a data directory. Models are saved to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from caseload.plans.models import clusters, forecast, matching, odds, raking, risk
from caseload.sources import folder, scratch


def adjusted_death_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate COVID-19 odds ratios of death per comorbidity, adjusted for age and the others."""
    return odds.adjusted_death_odds(folder.cases(spark, data_dir))


def bootstrap_death_rate_gaps(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate COVID-19 death rate differences by comorbidity count, with bootstrap intervals."""
    return odds.bootstrap_death_rate_gaps(folder.cases(spark, data_dir), seed=seed)


def raked_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute COVID-19 death rates by state, reweighting closed cases to represent all cases."""
    return raking.raked_death_rates(folder.cases(spark, data_dir))


def predict_death_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of death for later cases with a model trained on earlier ones."""
    model_path = scratch.new_scratch_path(spark, "death-model")
    return risk.predict_death_risk(folder.cases(spark, data_dir), model_path).scores


def predict_icu_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ICU admission probability for later cases with a model trained on earlier ones."""
    model_path = scratch.new_scratch_path(spark, "icu-model")
    return risk.predict_icu_need(folder.cases(spark, data_dir), model_path).scores


def infer_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each case's diagnosis with a model trained on earlier classified cases."""
    return risk.infer_diagnosis(folder.cases(spark, data_dir)).scores


def symptom_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign each case to one of four symptom clusters."""
    return clusters.symptom_clusters(folder.cases(spark, data_dir), seed=seed).cases


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of cases per state, alongside actual counts and a naive baseline."""
    return forecast.forecast_weekly_cases(
        folder.cases(spark, data_dir), folder.municipalities(spark, data_dir)
    )


def matched_vaccine_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vaccine effect on the COVID-19 death rate using propensity score matching."""
    return matching.matched_vaccine_effect(folder.cases(spark, data_dir))
