"""Unit tests for column expressions, using hand-computed expected values."""

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from quarterbook.functions import figures, labels, periods, text


def check(spark, column_fn, expected: dict, input_type="string"):
    values = lit(list(expected)).cast(f"array<{input_type}>")
    df = spark.range(1).select(explode(values).alias("value"))
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_strip_text_trims_only_unicode_whitespace(spark):
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    expected = {
        "\xa0\t a  b\n\N{EM SPACE}": "a  b",
        zero_width_text: zero_width_text,
        " ": "",
        None: None,
    }
    check(spark, text.strip_text, expected)


def test_strip_footnote_removes_only_trailing_digits(spark):
    expected = {
        "Office 12 \n": "Office",
        "Office 2 3": "Office 2",
        "Office 2,3": "Office 2,",
        "Office\N{ARABIC-INDIC DIGIT THREE}": "Office",
        "Office\N{SUPERSCRIPT TWO}": "Office\N{SUPERSCRIPT TWO}",
        "42": "",
    }
    check(spark, text.strip_footnote, expected)


def test_remove_literals_ignores_regex_syntax_and_keeps_inner_spaces(spark):
    removals = lit(["(a.*)", None, ""])
    expected = {"A (a.*) B (a.*)": "A  B", "A (ab)": "A (ab)"}
    check(spark, lambda name: text.remove_literals(name, removals), expected)


def test_replace_literals_applies_rules_in_order(spark):
    rules = expr("array(('a', 'b'), ('bb', ' c'), ('x', null))").cast(
        "array<struct<old_text: string, new_text: string>>"
    )
    check(
        spark,
        lambda name: text.replace_literals(name, rules),
        {"ab x": "c", "AB": "AB"},
    )


def test_strip_iteration_suffix_matches_at_any_position(spark):
    expected = {
        "Office - 2017 iteration": "Office",
        "A\xa0-2017iteration B ": "AB ",
        "A - 2017 Iteration": "A - 2017 Iteration",
    }
    check(spark, text.strip_iteration_suffix, expected)


def test_snake_case_converts_headers_to_column_names(spark):
    check(
        spark,
        text.snake_case,
        {" Ministerial department?": "ministerial_department", "?": ""},
    )


def test_plain_form_lowercases_ascii_only(spark):
    check(spark, text.plain_form, {" ÉCOLE\xa0 &\tMill ": "École and mill"})


def test_trigrams_use_unicode_code_points(spark):
    check(
        spark,
        text.trigrams,
        {"ab": [], "aaaa": ["aaa"], "a\U00020bb7c": ["a\U00020bb7c"]},
    )


def test_parse_period_accepts_only_supported_formats(spark):
    q1_cases = dict.fromkeys(["March 2026", "jan 2026", "2026 q1", "Q1 2026"], 8105)
    invalid_cases = dict.fromkeys(
        ["Q5 2026", "Sept 2026", "March  2026", "2026 March", "Q1 2026 (p)"]
    )
    check(
        spark, periods.parse_period, q1_cases | invalid_cases | {"DECEMBER 2020": 8084}
    )


def test_period_label_formats_year_and_quarter(spark):
    check(
        spark,
        periods.period_label,
        {8084: "2020 Q4", 8085: "2021 Q1", 0: "-1 Q4"},
        "int",
    )


def test_interval_is_unbounded_when_year_or_quarter_is_null(spark):
    df = spark.sql(
        "SELECT 2020 start_year, int(null) start_quarter, int(null) end_year, 4 end_quarter"
    )
    assert tuple(df.select(periods.interval_bounds()).first()) == (0, 2147483647)


def test_parse_figure_truncates_toward_zero(spark):
    invalid_cases = dict.fromkeys(
        ["1,240", "1e3", "+5", ".5", "5.", "1234567890", "", None]
    )
    check(
        spark,
        figures.parse_figure,
        {"\xa012.9 ": 12, "-12.9": -12, "007": 7} | invalid_cases,
    )


@pytest.mark.parametrize(("kind", "fits"), [("tinyint", False), ("smallint", True)])
def test_is_storable_figure_checks_target_type_range(spark, kind, fits):
    check(
        spark,
        lambda cell: figures.is_storable_figure(cell, kind),
        {"300": fits, None: True},
    )


def test_flag_yes_no_maps_only_1_to_yes(spark):
    check(spark, labels.flag_yes_no, {1: "Y", 0: "N", 2: "N", None: "N"}, "int")


def test_add_iteration_suffix_uses_first_matching_year_range(spark):
    iterations = expr(
        "array((null, 2017, ' old'), (2023, null, ' new'), (2024, null, ' later'))"
    ).cast("array<struct<from_year: int, to_year: int, suffix: string>>")
    expected = {2017: "A old", 2020: "A", 2023: "A new", 2025: "A new", None: "A"}
    check(
        spark,
        lambda year: labels.add_iteration_suffix(lit("A"), year, iterations),
        expected,
        "int",
    )
