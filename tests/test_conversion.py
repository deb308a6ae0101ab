"""Tests for parsing raw dates, numbers, codes and free text. Malformed values are synthetic."""

import math
import sys
from datetime import date

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseload import dictionary
from caseload.errors import ColumnCollisionError, MissingColumnsError
from caseload.functions import cohorts, text
from caseload.operators import columns, convert
from caseload.sources.table import overwrite_table
from tests.made_up import frame
from tests.support import assert_rows_equal

MARCH_5 = date(2024, 3, 5)


def converted(spark, operator, values, *args):
    raw_df = frame(spark, "place int, value string", *enumerate(values))
    return [
        row.value for row in sorted(operator(raw_df, *(args or [["value"]])).collect())
    ]


def test_parse_dates_accepts_supported_formats_and_drops_time(spark):
    values = [
        "2024-03-05",
        "2024-03-05 23:10:00",
        "2024-03-05T00:00:00",
        "2024-03-05 23:59:59.1",
        "2024-03-05T23:59:59.999999",
        "05/03/2024",
        "05/03/2024 08:00:00",
    ]
    assert converted(spark, convert.parse_dates, values) == [MARCH_5] * len(values)


def test_parse_dates_returns_null_for_malformed_values(spark):
    malformed = [
        None,
        "",
        "2024",
        "2024-02-30",
        "2023-02-29",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05 junk",
        "2024-03-05 25:00:00",
        "2024-03-05 10:00:00.1234567",
        "00/00/0000",
        "05/03/2024T08:00:00",
        "05/03/2024 08:00:00.5",
        "5/3/24",
        "0000-03-05",
    ]
    assert converted(spark, convert.parse_dates, malformed) == [None] * len(malformed)


def test_parse_dates_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    # This local time falls in a daylight saving gap in Sao Paulo.
    assert converted(spark, convert.parse_dates, ["2018-11-04 00:30:00"]) == [
        date(2018, 11, 4)
    ]


def test_parse_dates_falls_back_to_extra_formats(spark):
    parsed = converted(
        spark,
        convert.parse_dates,
        ["20240305", "05/03/2024", "x"],
        ["value"],
        ["yyyyMMdd"],
    )
    assert parsed == [MARCH_5, MARCH_5, None]


def test_cast_int_lenient(spark):
    cases = {
        "42": 42,
        "+7": 7,
        "007": 7,
        "-1": -1,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
        "0" * 30 + "5": 5,
        "2147483648": None,
        " 42": None,
        "42\n": None,
        "4.5": None,
        "1e2": None,
        "٤٢": None,
        "abc": None,
        "": None,
        None: None,
    }
    assert converted(spark, convert.cast_int_lenient, cases) == list(cases.values())


def test_cast_double_lenient(spark):
    cases = {
        "35": 35.0,
        ".5": 0.5,
        "41.": 41.0,
        "3.2e1": 32.0,
        "-1E-1": -0.1,
        "INF": math.inf,
        "+inf": math.inf,
        "-Infinity": -math.inf,
        "nan": math.nan,
        "-NAN": math.nan,
        "31,5": None,
        "1.5d": None,
        " 1.5": None,
        ".": None,
        "e5": None,
        "0x1p3": None,
        "": None,
        None: None,
    }
    assert_rows_equal(
        enumerate(converted(spark, convert.cast_double_lenient, cases)),
        enumerate(cases.values()),
    )


def test_decode_flags_requires_exact_codes(spark):
    values = ["1", "2", "9", "0", "01", "1.0", " 1", "", None]
    assert converted(spark, convert.decode_flags, values) == [True, False] + [None] * 7


@pytest.mark.parametrize(
    "book", dictionary.CODE_LABELS.values(), ids=dictionary.CODE_LABELS
)
def test_decode_labels_maps_only_known_codes(spark, book):
    codes = [*"0123459", "M", " 1", "01", "", None]
    labels = converted(spark, convert.decode_labels, codes, {"value": book})
    assert labels == [book.get(code) for code in codes]


def test_conversions_accept_already_typed_columns(spark):
    typed_df = frame(
        spark,
        "day timestamp_ntz, age bigint, bmi float, flag int",
        ("2024-03-05T23:00:00", 7, 1.5, 2),
    )
    typed_df = convert.decode_flags(convert.parse_dates(typed_df, ["day"]), ["flag"])
    typed_df = convert.cast_double_lenient(
        convert.cast_int_lenient(typed_df, ["age"]), ["bmi"]
    )
    assert_rows_equal(
        convert.decode_flags(typed_df, ["flag"]), [(MARCH_5, 7, 1.5, False)]
    )


def test_whitespace_matches_unicode_property():
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    assert "".join(regex.findall(r"\p{White_Space}", characters)) == text.WHITESPACE


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(text.WHITESPACE + "aZÓç'\\%\x1f\u200b\u0301")),
        min_size=30,
    )
)
def test_normalize_strings_trims_lowercases_and_is_idempotent(spark, values):
    normalized = converted(spark, convert.normalize_strings, values, ())
    assert normalized == [value.strip(text.WHITESPACE).lower() for value in values]
    assert converted(spark, convert.normalize_strings, normalized, ()) == normalized


def test_normalize_strings_skips_categoricals_before_and_after_write(spark, tmp_path):
    raw_df = frame(
        spark,
        "state string, outcome string, note string",
        (" PE", "2", "\t São  Paulo\n"),
    )
    tagged_df = convert.decode_labels(
        columns.mark_categorical(raw_df, ["state"]), {"outcome": {"2": "Óbito"}}
    )
    for df in (tagged_df, overwrite_table(tagged_df, str(tmp_path))):
        assert_rows_equal(
            convert.normalize_strings(df), [(" PE", "Óbito", "são  paulo")]
        )


def test_lowercase_columns_preserves_special_characters(spark):
    df = spark.range(1).selectExpr(
        "' X ' AS `Camel Case`", "'05/03/2024' AS `DT_a.b`", "'Y' AS `t``k`"
    )
    lowercased_df = columns.lowercase_columns(df)
    assert lowercased_df.columns == ["camel case", "dt_a.b", "t`k"]
    assert_rows_equal(
        convert.normalize_strings(convert.parse_dates(lowercased_df, ["dt_a.b"])),
        [("x", MARCH_5, "y")],
    )


def test_lowercase_columns_raises_on_name_collision(spark):
    with pytest.raises(ColumnCollisionError, match="A, a"):
        columns.lowercase_columns(
            spark.range(1).selectExpr("1 AS A", "2 AS a", "3 AS b")
        )


def test_columns_are_matched_by_prefix_type_or_name(spark):
    df = frame(spark, "dt_a int, b string, c int, d int", (1, "2", 3, 4))
    assert columns.match_columns(df, ("dt_", "none_"), StringType, ["d"]) == [
        "dt_a",
        "b",
        "d",
    ]
    assert columns.match_columns(df, prefixes=("",)) == df.columns
    assert_rows_equal(
        columns.apply_to_columns(df, lambda c: -c, ("dt_",), names=["d"]),
        [(-1, "2", 3, -4)],
    )
    with pytest.raises(MissingColumnsError, match="x, y"):
        columns.match_columns(df, names=["x", "c", "y"])


def test_age_band_boundaries(spark):
    expected = [
        (16, "3", "pediatrico"),
        (-1, "3", "pediatrico"),
        (17, "3", "adulto"),
        (59, "3", "adulto"),
        (60, "3", "idoso"),
        (70, "2", "pediatrico"),
        (None, "1", "pediatrico"),
        (None, "3", "idoso"),
        (30, None, "idoso"),
        (30, "03", "idoso"),
    ]
    ages_df = frame(
        spark, "nu_idade_n int, tp_idade string", *(row[:2] for row in expected)
    )
    assert_rows_equal(ages_df.withColumn("band", cohorts.age_band()), expected)
    custom_band = cohorts.age_band(cuts=[18], labels=["minor", "adult"], unknown="?")
    assert ages_df.filter(custom_band == "?").count() == 3


def test_top_code_buckets_counts_at_or_above_cap(spark):
    buckets_df = spark.range(5).select("id", cohorts.top_code(F.col("id"), cap=2))
    assert_rows_equal(buckets_df, enumerate(["0", "1", "2+", "2+", "2+"]))
