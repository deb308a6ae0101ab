"""Geographic reports. Cases are aggregated by code before lookup tables are joined.

This avoids join skew: a municipality with a third of all cases reaches each join as a few rows.
Lookup tables have no broadcast hint: Spark checks their size and shuffles the counts if needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.dictionary import AGE_BANDS, COVID
from caseload.functions import cohorts
from caseload.functions.stats import sum_if
from caseload.operators.aggregate import group_count
from caseload.operators.graph import follow_to_cycles
from caseload.operators.rows import dedup_by_key
from caseload.plans.reports.severity import (
    AGE_REPORT_METRICS,
    filter_by_diagnosis,
    aggregate_severity,
    severity_counts,
)
from caseload.sources import scratch

RATE_POPULATION_BASE = 100_000


def severity_by_age_all_towns(
    cases: DataFrame, municipalities: DataFrame, diagnosis: str = COVID
) -> DataFrame:
    """Build the city report (severity by age band) for every municipality of residence."""
    band = cohorts.age_band().alias("grupo_risco")
    report = aggregate_severity(
        filter_by_diagnosis(cases, diagnosis), ["co_mun_res", band], AGE_REPORT_METRICS
    )
    municipality_names = municipalities.selectExpr("co_mun AS co_mun_res", "nm_mun")
    return report.join(municipality_names, "co_mun_res", "left").select(
        "co_mun_res", "grupo_risco", "nm_mun", *AGE_REPORT_METRICS
    )


def age_standardized_rates(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute case, death and age-standardised death rates per 100,000 residents by state.

    The standard population is the national age distribution. Only municipalities with a positive
    population in every age band contribute to the population and case counts.
    """
    populated = municipalities.filter(
        " AND ".join(f"pop_{band} > 0" for band in AGE_BANDS)
    )
    stack_args = ", ".join(f"'{band}', pop_{band}" for band in AGE_BANDS)
    residents = populated.selectExpr(
        "co_mun",
        "sg_uf",
        f"stack({len(AGE_BANDS)}, {stack_args}) AS (band, population)",
    )
    counts = severity_counts(
        cases, [F.col("co_mun_res").alias("co_mun"), cohorts.age_band().alias("band")]
    )
    totals = [
        F.expr(f"coalesce(sum({n}), 0) AS {n}")
        for n in ("population", "cases", "deaths")
    ]
    strata = (
        residents.join(counts, ["co_mun", "band"], "left")
        .groupBy("sg_uf", "band")
        .agg(*totals)
        .withColumn("standard", F.sum("population").over(Window.partitionBy("band")))
    )
    adjusted_rate_sql = (
        f"{RATE_POPULATION_BASE} * sum(deaths / population * standard) / sum(standard)"
    )
    return strata.groupBy("sg_uf").agg(
        *totals,
        F.expr(f"sum(cases) / sum(population) * {RATE_POPULATION_BASE} AS case_rate"),
        F.expr(f"sum(deaths) / sum(population) * {RATE_POPULATION_BASE} AS death_rate"),
        F.expr(f"{adjusted_rate_sql} AS adjusted_death_rate"),
    )


def top_death_rate_towns(
    cases: DataFrame, municipalities: DataFrame, top_n: int = 5, min_cases: int = 10
) -> DataFrame:
    """Return each state's `top_n` municipalities by death rate, with at least `min_cases` cases."""
    death_rates = (
        severity_counts(cases, [F.col("co_mun_res").alias("co_mun")])
        .filter(F.col("cases") >= min_cases)
        .join(municipalities, "co_mun")
        .withColumn("death_rate", F.col("deaths") / F.col("cases"))
    )
    rank_window = Window.partitionBy("sg_uf").orderBy(
        F.desc("death_rate"), F.desc("cases"), "co_mun"
    )
    ranked = death_rates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    return ranked.select(
        "sg_uf", "rank", "co_mun", "nm_mun", "cases", "deaths", "death_rate"
    )


def patient_flows(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count cases by health region of residence and of admission. Unknown regions are null."""
    routes = severity_counts(cases, ["co_mun_res", "co_mu_inte"])
    for code_col, region_col in (
        ("co_mun_res", "from_region"),
        ("co_mu_inte", "to_region"),
    ):
        regions = municipalities.selectExpr(
            f"co_mun AS {code_col}", f"co_regiao AS {region_col}"
        )
        routes = routes.join(regions, code_col, "left")
    flows = routes.groupBy("from_region", "to_region").agg(
        F.sum("cases").alias("cases"),
        sum_if(F.col("co_mun_res") != F.col("co_mu_inte"), "cases").alias("other_town"),
        F.expr("sum(deaths) / sum(cases) AS death_rate"),
    )
    share = F.col("cases") / F.sum("cases").over(Window.partitionBy("from_region"))
    return flows.select(
        "from_region",
        "to_region",
        "cases",
        share.alias("share"),
        "other_town",
        "death_rate",
    )


def referral_catchments(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Find each municipality's most common admission destination and the hub it leads to.

    Following `refers_to` ends in a cycle, often a self-loop where a municipality treats its own
    residents. `hub` is the lowest code in the cycle, `hops` is the number of steps to reach it, and
    `catchment_cases` is the total cases of all municipalities that share the hub.
    """
    codes = municipalities.select("co_mun")
    routes = (
        group_count(cases, [F.col("co_mun_res").alias("co_mun"), "co_mu_inte"])
        .join(codes.toDF("co_mu_inte"), "co_mu_inte")
        .withColumn("residents", F.sum("cases").over(Window.partitionBy("co_mun")))
    )
    top_routes = dedup_by_key(routes, ["co_mun"], [F.desc("cases"), "co_mu_inte"])
    edges = codes.join(top_routes, "co_mun", "left").selectExpr(
        "co_mun AS node",
        "coalesce(co_mu_inte, co_mun) AS successor",
        "coalesce(residents, 0) AS residents",
    )
    edges = scratch.materialize(edges, "referrals")
    return edges.join(follow_to_cycles(edges), "node").select(
        F.col("node").alias("co_mun"),
        F.col("successor").alias("refers_to"),
        "hub",
        "hops",
        F.sum("residents").over(Window.partitionBy("hub")).alias("catchment_cases"),
    )
