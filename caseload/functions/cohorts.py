"""Cohort expressions used in reports: age band, comorbidity bucket, ICU admission and death."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions.sqltext import quote

AGE_COLUMNS = ("nu_idade_n", "tp_idade")
SEVERITY_COLUMNS = ("uti", "evolucao")


def age_band(
    age_col: str = "nu_idade_n",
    unit_col: str = "tp_idade",
    cuts: Sequence[int] = (17, 60),
    labels: Sequence[str] = dictionary.AGE_BANDS,
    unknown: str | None = None,
) -> Column:
    """Return the age band for an age given in days, months or years.

    `cuts[i]` is the exclusive upper bound of band `i`, in years. Ages in days or months fall in
    the first band. Otherwise, a null age or an unknown unit gets the `unknown` label, which
    defaults to the last band because the published reports count such cases as elderly.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError(
            f"{len(cuts)} cuts need {len(cuts) + 1} labels, not {len(labels)}"
        )
    age = F.col(quote(age_col))
    unit = F.col(quote(unit_col))
    band = F.when(
        unit.isin(dictionary.AGE_IN_DAYS, dictionary.AGE_IN_MONTHS), labels[0]
    )
    band = band.when(
        ~unit.eqNullSafe(dictionary.AGE_IN_YEARS) | age.isNull(), unknown or labels[-1]
    )
    for cut, label in zip(cuts, labels):
        band = band.when(age < cut, label)
    return band.otherwise(labels[-1])


def age_in_years(max_age: int = 120) -> Column:
    """Return the age in whole years, or null if the unit is unknown or the age is out of range."""
    age, unit = F.col("nu_idade_n"), F.col("tp_idade")
    years = (
        F.when(unit == dictionary.AGE_IN_YEARS, age)
        .when(unit == dictionary.AGE_IN_MONTHS, F.floor(age / 12))
        .when(unit == dictionary.AGE_IN_DAYS, F.floor(age / 365.25))
    )
    return F.when(years.between(0, max_age), years.cast("int"))


def count_true(flags: Sequence[str]) -> Column:
    """Count the true flags in each row, treating null as false."""
    return F.expr(" + ".join(f"if({quote(flag)}, 1, 0)" for flag in flags))


def flag_mask(flags: Sequence[str]) -> Column:
    """Encode a row's flags as a bitmask, with bit `i` set if `flags[i]` is true."""
    return F.expr(
        " | ".join(
            f"if({quote(flag)}, {1 << bit}, 0)" for bit, flag in enumerate(flags)
        )
    )


def top_code(count: Column, cap: int = 3) -> Column:
    """Convert a count to a label, grouping values of `cap` or more into a bucket such as `3+`."""
    return F.when(count >= cap, f"{cap}+").otherwise(count.cast("string"))


def comorbidity_bucket(
    flags: Sequence[str] = dictionary.COMORBIDITIES, cap: int = 3
) -> Column:
    """Bucket the comorbidity count, by default as `0`, `1`, `2` or `3+`."""
    return top_code(count_true(flags), cap)


def in_icu() -> Column:
    """Return whether the patient was admitted to intensive care. Never null."""
    return F.col("uti").eqNullSafe(True)


def died() -> Column:
    """Return whether the patient died of the illness, excluding other causes. Never null."""
    return F.col("evolucao").eqNullSafe(dictionary.DEATH)


def has_outcome() -> Column:
    """Return whether the case was closed with a valid outcome. Never null."""
    return F.col("evolucao").isin(*dictionary.OUTCOMES).eqNullSafe(True)
