"""Entry points that run the reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caseload import dictionary
from caseload.plans.reports import (
    care,
    factors,
    geography,
    publish,
    runner,
    severity,
    timeline,
    transmission,
)
from caseload.sources import folder, scratch


def _read_cases_and_municipalities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return folder.cases(spark, data_dir), folder.municipalities(spark, data_dir)


def severity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report: COVID-19 cases, ICU and death rates by age band in the home city."""
    return severity.severity_by_age(folder.cases(spark, data_dir))


def severity_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national report: COVID-19 cases, ICU and death rates by comorbidity count."""
    return severity.severity_by_comorbidity(folder.cases(spark, data_dir))


def cohort_line_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each admitted COVID-19 case with its age band, comorbidities and outcome."""
    return severity.cohort_line_list(folder.cases(spark, data_dir))


def bound_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute influenza and COVID-19 severity by state for ages 60+ using parameterised SQL."""
    diagnoses = (dictionary.INFLUENZA, dictionary.COVID)
    return runner.cohort_by_state(
        folder.cases(spark, data_dir), diagnoses, dictionary.AGE_IN_YEARS, 60
    )


def severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate severity by state, diagnosis and age band with all subtotals, for dashboards."""
    return severity.severity_cube(folder.cases(spark, data_dir))


def severity_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute COVID-19 severity by sex, race and education, with death rate confidence intervals."""
    return severity.severity_by_demographics(folder.cases(spark, data_dir))


def vaccination_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute COVID-19 severity by age band and vaccine doses received before symptom onset."""
    return severity.vaccination_outcomes(folder.cases(spark, data_dir))


def risk_factor_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the COVID-19 mortality risk ratio for each comorbidity."""
    return factors.risk_factor_ratios(folder.cases(spark, data_dir))


def comorbidity_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent comorbidity combinations in COVID-19 cases and report their severity."""
    return factors.comorbidity_combinations(folder.cases(spark, data_dir))


def symptom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each symptom by diagnosis."""
    return factors.symptom_profile(folder.cases(spark, data_dir))


def other_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case counts and death rates for conditions reported in free text."""
    return factors.other_conditions(folder.cases(spark, data_dir))


def virus_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly positivity rate of each virus among tested admissions."""
    return factors.virus_positivity(folder.export(spark, data_dir))


def severity_by_age_all_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report for every municipality."""
    return geography.severity_by_age_all_towns(
        *_read_cases_and_municipalities(spark, data_dir)
    )


def age_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case, death and age-standardised death rates per 100,000 residents by state."""
    return geography.age_standardized_rates(
        *_read_cases_and_municipalities(spark, data_dir)
    )


def top_death_rate_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five municipalities with the highest death rate in each state."""
    return geography.top_death_rate_towns(
        *_read_cases_and_municipalities(spark, data_dir)
    )


def patient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by health region of residence and of admission."""
    return geography.patient_flows(*_read_cases_and_municipalities(spark, data_dir))


def referral_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hub that each municipality's main referral route leads to."""
    return geography.referral_catchments(
        *_read_cases_and_municipalities(spark, data_dir)
    )


def weekly_case_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed and cumulative epidemic curve by state and diagnosis."""
    return timeline.weekly_case_curve(folder.cases(spark, data_dir))


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks when a health region's case count far exceeds its trailing eight-week baseline."""
    return timeline.outbreak_alerts(*_read_cases_and_municipalities(spark, data_dir))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the COVID-19 effective reproduction number by state and week."""
    return transmission.reproduction_number(
        *_read_cases_and_municipalities(spark, data_dir)
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from symptom onset to data entry by state and month."""
    return timeline.reporting_delay(folder.cases(spark, data_dir))


def nowcast_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final case counts for recent weeks, accounting for late-arriving records."""
    return timeline.nowcast_recent_weeks(folder.cases(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct admitted patients by state and month, with subtotals."""
    return timeline.distinct_patients(folder.export(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise length of stay by diagnosis, outcome and ICU status."""
    return care.length_of_stay(folder.cases(spark, data_dir))


def icu_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ICU occupancy per unit with its bed capacity."""
    return care.icu_daily_census(
        folder.cases(spark, data_dir), folder.units(spark, data_dir)
    )


def survival_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-hospital survival curves for COVID-19 cases by comorbidity count."""
    return care.survival_by_comorbidity(folder.cases(spark, data_dir))


def unit_mortality_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's ratio of observed to expected deaths, adjusted for case mix."""
    return care.unit_mortality_ratios(folder.cases(spark, data_dir))


def approx_care_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of age, BMI and days to admission by diagnosis."""
    return care.care_quantiles(folder.cases(spark, data_dir))


def publish_suppressed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the public release of counts by municipality, month and diagnosis."""
    return publish.publish_counts(
        folder.cases(spark, data_dir), scratch.new_scratch_path(spark, "release")
    )


def publish_deidentified_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the public release of k-anonymised case records."""
    return publish.publish_cases(
        folder.cases(spark, data_dir), scratch.new_scratch_path(spark, "release")
    )
