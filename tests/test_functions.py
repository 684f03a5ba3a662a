"""Row-level rules on hand-written cases. Broken texts are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from downrange.functions.dates import date_parts, epoch_seconds
from downrange.functions.json_text import json_array_elements, elements, is_well_formed
from downrange.functions.labels import parse_labels
from downrange.functions.ratios import percent
from downrange.operators.documents import Field, FieldKind, extract_fields


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def texts(spark, values):
    return spark.range(1).select(F.explode(F.lit(list(values))).alias("doc"))


def evaluate_expression(spark, expression, values):
    return dict(texts(spark, values).select("doc", expression).collect())


def extract_field_values(spark, field, values):
    docs = {f'{{"x": {value}}}': value for value in values}
    rows = extract_fields(texts(spark, docs), [field], keep=["doc"]).collect()
    return {docs[doc]: value for doc, value in rows}


def test_flag_fields_follow_truthiness(spark):
    expected = {
        **dict.fromkeys(
            ["false", "0", "0.0", "-0.0", "0e3", '""', "[]", "[ ]", "{}"], 0
        ),
        **dict.fromkeys(
            ["true", "2", "0.1", '"false"', '"0"', '"null"', "[0]", '{"a": 0}'], 1
        ),
        "null": None,
    }
    assert extract_field_values(spark, Field("x", FieldKind.FLAG), expected) == expected


def test_integers_and_numbers_are_not_coerced(spark):
    integers = {
        "7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "3.0": None,
    }
    invalid = dict.fromkeys(['"7"', '"NaN"', "true", "[1]", "null"])
    numbers = {"7": 7.0, "2.5": 2.5, "1e3": 1000.0}
    assert (
        extract_field_values(spark, Field("x", FieldKind.INTEGER), integers | invalid)
        == integers | invalid
    )
    assert (
        extract_field_values(spark, Field("x", FieldKind.NUMBER), numbers | invalid)
        == numbers | invalid
    )


def test_list_fields_preserve_content_and_default_to_empty(spark):
    expected = {
        '[2.0, {"b": null, "a": 1}]': '[2.0,{"b":null,"a":1}]',
        **dict.fromkeys(["null", "7", "{}", '"[1]"', r'"\u005b1]"'], "[]"),
    }
    assert extract_field_values(spark, Field("x", FieldKind.LIST), expected) == expected


def test_default_applies_only_to_missing_keys(spark):
    expected = {
        "{}": 1,
        '{"x": null}': None,
        '{"x": false}': 0,
        '{"inner": {"x": false}}': 1,
    }
    result_df = extract_fields(
        texts(spark, expected), [Field("x", FieldKind.FLAG, if_absent=1)], keep=["doc"]
    )
    assert dict(result_df.collect()) == expected


def test_malformed_or_non_object_json_yields_null_fields(spark):
    docs = [
        '{"x": "a"} x',
        '{"x": "a"},{}',
        '{"x": "a", "y":',
        '[{"x": "a"}]',
        "{'x': 'a'}",
        "",
    ]
    assert {
        row.x for row in extract_fields(texts(spark, docs), [Field("x")]).collect()
    } == {None}


def test_well_formed_json(spark):
    expected = {
        **dict.fromkeys(["null", " [1]\n", '"a"', "7", '{"a": 1, "a": 2}'], True),
        **dict.fromkeys(
            ["", " ", "[1", "[1]]", "[1],[2]", "[1,]", "['a']", "NaN", None], False
        ),
    }
    assert evaluate_expression(spark, is_well_formed("doc"), expected) == expected


def test_json_injection_cannot_escape_validation_wrapper(spark):
    injection_docs = [
        '["Bee"],"end of text"] junk',
        '[{"id":"r","name":"n"}],null],"marker":"end of text"} junk',
        '["a"],null],"other":[["b"]',
        '["a"],null]},"frame":{"items":[["b"]',
        '["a"],null]}} junk',
    ]
    assert set(
        evaluate_expression(spark, is_well_formed("doc"), injection_docs).values()
    ) == {False}
    for expression in (json_array_elements("doc"), parse_labels("doc")):
        assert evaluate_expression(spark, expression, injection_docs) == dict.fromkeys(
            injection_docs
        )


def test_array_parsing_tolerates_duplicate_keys(spark):
    doc = '[{"reason":"x"},{"altitude":1,"altitude":2,"reason":"y"},"S\\"hip",7,"{}"]'
    reasons = elements("doc", "STRUCT<reason: STRING>")["reason"]
    actual = (
        texts(spark, [doc])
        .select(reasons, parse_labels("doc"), json_array_elements("doc"))
        .first()
    )
    assert actual[:2] == (["x", "y", None, None, None], ['s"hip', "{}"])
    assert [json.loads(item) for item in actual[2]] == json.loads(doc)


def test_number_formatting_is_independent_of_nesting_depth(spark):
    numbers = [
        "7",
        "7.0",
        "7.50",
        "-0.25",
        "1e3",
        "12345678.5",
        "123456789012345678901",
        '"7.00"',
    ]
    docs = [f'{{"x": {number}, "inner": {{"x": {number}}}}}' for number in numbers]
    rows = extract_fields(
        texts(spark, docs), [Field("x"), Field("nested", path="inner.x")]
    ).collect()
    assert [row.nested for row in rows] == [row.x for row in rows]
    assert [row.x for row in rows[:2]] == ["7", "7.0"]


def test_json_array_elements_returns_json_strings(spark):
    doc = '[{"b": 3.0, "a": null}, "{}", "", null, 7, [true]]'
    actual = evaluate_expression(
        spark, json_array_elements("doc"), [doc, "[]", doc[:-1], "{}"]
    )
    assert [json.loads(item) for item in actual.pop(doc)] == json.loads(doc)
    assert actual == {"[]": [], doc[:-1]: None, "{}": None}


def test_parse_labels_normalizes_and_filters_values(spark):
    expected = {
        '[" Acme ", "ACME"]': ["acme", "acme"],
        r'["ÉTOILE", "\u0041\t", "", " ", null, 7, ["x"]]': ["Étoile", "a\t"],
        '["a, b","c"]': ["a, b", "c"],
        "[]": [],
        **dict.fromkeys([None, "", "null", '["a",', "['a']", '["a"] x', '{"a": "b"}']),
    }
    assert evaluate_expression(spark, parse_labels("doc"), expected) == expected


@pytest.mark.parametrize(
    ("precision", "expected"),
    [
        ("HOUR", (2020, 12, 31)),
        ("month", (2020, 12, None)),
        (" day", (2020, None, None)),
        ("minute", (2020, None, None)),
        (None, (2020, None, None)),
    ],
)
def test_date_parts_respect_precision_without_timezone_conversion(
    spark, precision, expected
):
    parts = date_parts("doc", F.lit(precision).cast("string")).values()
    assert (
        texts(spark, ["2020-12-31T23:30:00-05:00"]).select(*parts).first() == expected
    )


def test_epoch_seconds_parses_only_supported_timestamps(spark):
    expected = {
        "1970-01-02": 86_400,
        "1970-01-01 01:00:00": 3_600,
        "1970-01-01T00:00:00-05:30": 19_800,
        "1969-12-31T23:59:59.999Z": -1,
        **dict.fromkeys(
            ["2020", "2020-05", "2020-5-1", "2021-02-29", " 2020-05-01", None]
        ),
        **dict.fromkeys(["2020-05-01T24:00:00", "2020-05-01T10:00", "2020-05-01\n"]),
    }
    assert evaluate_expression(spark, epoch_seconds("doc"), expected) == expected


def test_percent_rounds_half_up(spark):
    cases = [(1, 32, 2), (201, 20_000, 2), (1, 16, 1), (0, 0, 2)]
    percentages = [
        percent(F.lit(count), F.lit(total), scale) for count, total, scale in cases
    ]
    assert spark.range(1).select(*percentages).first() == (3.13, 1.01, 6.3, None)
