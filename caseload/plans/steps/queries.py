"""Queries that run each operator in isolation on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions import cohorts
from caseload.layout import NOTIFICATIONS
from caseload.operators import aggregate, checks, columns, convert, profile, rows
from caseload.plans.loading import cleaning, messages
from caseload.plans.reports import runner, severity
from caseload.sources import folder, sql


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export without any transformation."""
    return folder.read_raw_table(spark, data_dir, folder.EXPORT)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the city report from its SQL file."""
    views = {runner.VIEW_NAME: folder.cases(spark, data_dir)}
    return sql.run_sql(spark, runner.AGE_REPORT.read_text(encoding="utf-8"), views)


def sql_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the national report from its SQL file, which uses a common table expression (CTE)."""
    views = {runner.VIEW_NAME: folder.cases(spark, data_dir)}
    return sql.run_sql(
        spark, runner.COMORBIDITY_REPORT.read_text(encoding="utf-8"), views
    )


def run_sql_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored diagnoses that are not valid labels, binding the labels to `?` parameters."""
    markers = ", ".join("?" * len(dictionary.DIAGNOSES))
    query = f"SELECT DISTINCT classi_fin FROM {runner.VIEW_NAME} WHERE classi_fin NOT IN ({markers})"
    views = {runner.VIEW_NAME: folder.cases(spark, data_dir)}
    return sql.run_sql(spark, query, views, dictionary.DIAGNOSES)


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the mixed-case column names of the legacy export."""
    return columns.lowercase_columns(
        folder.read_raw_table(spark, data_dir, folder.LEGACY_EXPORT)
    )


def apply_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in location codes and dose dates, selected by prefix."""
    export = folder.export(spark, data_dir).select(
        "src_seq",
        "nu_notific",
        "co_mun_res",
        "co_mu_inte",
        "co_uni_not",
        *dictionary.VACCINE_DOSES,
    )
    return columns.apply_to_columns(
        export, lambda c: F.nullif(c, F.lit("")), ("co_", "dos")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stored case columns that the city report uses, in a fixed order."""
    names = [
        "src_seq",
        "co_mun_res",
        "classi_fin",
        *cohorts.AGE_COLUMNS,
        *cohorts.SEVERITY_COLUMNS,
    ]
    return columns.select_columns(folder.cases(spark, data_dir), names)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's main dates and its parse failure count across all date columns."""
    export = folder.export(spark, data_dir)
    date_cols = columns.match_columns(export, prefixes=NOTIFICATIONS.date_prefixes)
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in date_cols)
    parsed = convert.parse_dates(
        export.selectExpr("src_seq", *date_cols, f"{non_null_count} AS written"),
        date_cols,
    )
    return parsed.selectExpr(
        "src_seq",
        "dt_notific",
        "dt_sin_pri",
        "dt_nasc",
        "dt_interna",
        "dt_tomo",
        "dose_1_cov",
        "dos_re_bi",
        f"written - ({non_null_count}) AS unreadable",
    )


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's age to an integer, keeping the original string alongside it."""
    ages = folder.export(spark, data_dir).selectExpr(
        "src_seq", "nu_idade_n AS raw", "nu_idade_n"
    )
    return convert.cast_int_lenient(ages, NOTIFICATIONS.integers)


def cast_double_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's BMI to a double, keeping the original string alongside it."""
    bmi = folder.export(spark, data_dir).selectExpr(
        "src_seq", "obes_imc AS raw", "obes_imc"
    )
    return convert.cast_double_lenient(bmi, NOTIFICATIONS.doubles)


def cast_numbers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's age and BMI to numeric types; invalid values become null."""
    export = folder.export(spark, data_dir).select("src_seq", "nu_idade_n", "obes_imc")
    with_age = convert.cast_int_lenient(export, NOTIFICATIONS.integers)
    return convert.cast_double_lenient(with_age, NOTIFICATIONS.doubles)


def decode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the forty yes/no/unknown fields of each raw record to booleans."""
    flags = columns.select_columns(
        folder.export(spark, data_dir), ["src_seq", *dictionary.FLAGS]
    )
    return convert.decode_flags(flags, dictionary.FLAGS, dictionary.YES, dictionary.NO)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw record's sex, race, education, outcome and diagnosis codes to labels."""
    codes = folder.export(spark, data_dir).select("src_seq", *dictionary.CODE_LABELS)
    return convert.decode_labels(codes, dictionary.CODE_LABELS)


def mark_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark state and vaccine manufacturer as categorical so only the place name is normalised."""
    export = folder.export(spark, data_dir).select(
        "src_seq", "sg_uf", "fab_cov_1", "id_mn_resi"
    )
    categorical_cols = columns.match_columns(
        export, prefixes=NOTIFICATIONS.categorical_prefixes
    )
    return convert.normalize_strings(columns.mark_categorical(export, categorical_cols))


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the non-categorical string columns of each raw record."""
    export = folder.export(spark, data_dir).select(
        "src_seq",
        "nu_notific",
        "co_mun_res",
        "id_mn_resi",
        "morb_desc",
        "observa",
        "lote_1_cov",
        "campo_01",
        "sg_uf",
        "fab_cov_1",
        "qt_exames",
    )
    return convert.normalize_strings(cleaning.mark_layout_categoricals(export))


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the types of each raw record's core fields, with no other cleaning."""
    export = folder.export(spark, data_dir)
    return cleaning.convert_types(
        columns.select_columns(export, ["src_seq", *dictionary.CORE_FIELDS])
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by raw notification number, keeping the first record in the export."""
    export = folder.export(spark, data_dir).select(
        "nu_notific",
        "src_seq",
        "dt_digita",
        "hospital",
        "uti",
        "classi_fin",
        "evolucao",
        "observa",
    )
    return rows.dedup_by_key(export, ["nu_notific"], ["src_seq"])


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entered record and the record count for each normalised case key."""
    fields = ["dt_digita", "src_seq", "hospital", "classi_fin", "evolucao"]
    export = folder.export(spark, data_dir).select("nu_notific", *fields)
    typed = cleaning.convert_types(messages.normalize_case_key(export))
    return rows.dedup_latest_with_count(
        typed, ["nu_notific"], ["dt_digita", "src_seq"], "copies"
    ).select(
        "nu_notific",
        "src_seq",
        "copies",
        "dt_digita",
        "hospital",
        "classi_fin",
        "evolucao",
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and normalise the full-width export, keeping only admitted cases."""
    return cleaning.clean_records(
        cleaning.convert_types(folder.export(spark, data_dir))
    )


def prepare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis-ready table, with mostly null columns dropped, without writing it."""
    return cleaning.prepare_table(folder.export(spark, data_dir)).rows


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw export."""
    return profile.null_profile(
        folder.export(spark, data_dir), profile.COLUMNS_PER_SCAN
    )


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cases that are flagged as admitted."""
    admitted = rows.filter_flag(folder.cases(spark, data_dir), NOTIFICATIONS.admitted)
    return admitted.select("src_seq", "nu_notific", "hospital", "uti")


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored COVID-19 cases for residents of the home municipality."""
    filters = {
        "classi_fin": dictionary.COVID,
        "co_mun_res": dictionary.HOME_MUNICIPALITY,
    }
    cohort = rows.filter_cohort(folder.cases(spark, data_dir), filters)
    return cohort.select("src_seq", "nu_notific", *filters)


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an age band to each stored case."""
    cases = folder.cases(spark, data_dir)
    return cases.select(
        "src_seq", *cohorts.AGE_COLUMNS, cohorts.age_band().alias("grupo_risco")
    )


def count_true_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comorbidities of each stored case."""
    total = cohorts.count_true(dictionary.COMORBIDITIES)
    return folder.cases(spark, data_dir).select(
        "src_seq", total.alias("total_comorbidades")
    )


def top_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored case's comorbidity count and its top-coded bucket."""
    bucket = cohorts.top_code(F.col("total_comorbidades"))
    return count_true_flags(spark, data_dir).withColumn("n_comorbidades", bucket)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored cases that were admitted to the ICU."""
    return aggregate.count_rows(folder.cases(spark, data_dir), where=cohorts.in_icu())


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored cases per age band."""
    band = cohorts.age_band().alias("grupo_risco")
    return aggregate.group_count(folder.cases(spark, data_dir), [band])


def group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICU and death rates of the stored cases per diagnosis."""
    return severity.aggregate_severity(folder.cases(spark, data_dir), ["classi_fin"])


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and distinct notification numbers in the raw export."""
    return aggregate.count_distinct(folder.export(spark, data_dir), NOTIFICATIONS.key)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (diagnosis, outcome) pairs in the stored cases."""
    return aggregate.distinct_values(
        folder.cases(spark, data_dir), ["classi_fin", "evolucao"]
    )


def sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored cases per comorbidity bucket, sorted by bucket."""
    bucket = cohorts.comorbidity_bucket().alias("n_comorbidades")
    counts = aggregate.group_count(folder.cases(spark, data_dir), [bucket])
    return rows.sort_by_label(counts, ["n_comorbidades"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records with a duplicate notification number."""
    return checks.run_checks(
        folder.export(spark, data_dir), [checks.unique(NOTIFICATIONS.key)]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records with a null notification number."""
    return checks.run_checks(
        folder.export(spark, data_dir), [checks.not_null(NOTIFICATIONS.key)]
    )


def check_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored cases whose admission flag is false or null."""
    admitted_check = checks.rule("hospital", F.col("hospital"), null_is_violation=True)
    return checks.run_checks(folder.cases(spark, data_dir), [admitted_check])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored outcomes that are not in the data dictionary, with their row counts."""
    return checks.count_invalid_values(
        folder.cases(spark, data_dir), "evolucao", dictionary.OUTCOMES
    )
