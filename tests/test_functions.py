"""Boundary tests for scalar expressions. The malformed JSON is synthetic test data."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import table
from tracklake.functions import exact, json_values, music, text
from tracklake.providers.lastfm import count_or_zero


def evaluate(spark, expression, data_type, inputs):
    json_values.allow_duplicate_keys(spark)
    df = table(spark, f"n int, x {data_type}", enumerate(inputs)).selectExpr(
        "n", expression
    )
    return [value for _, value in sorted(df.collect(), key=lambda row: row.n)]


def assert_evaluates_to(spark, expression, data_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            json_values.as_text,
            {'" a "': " a ", '""': "", "12": "12", "9" * 25: "9" * 25, '"true"': "true"}
            | dict.fromkeys(["null", "true", "1.5", "5.0", "[1]", "{}"]),
        ),
        (
            json_values.as_integer,
            {"-7": -7, '"12"': 12, str(2**63 - 1): 2**63 - 1}
            | dict.fromkeys(
                [str(2**63), "2.7", "5.0", "1e3", '"3.7"', '" 1"', '"n/a"', "true"]
            ),
        ),
        (
            json_values.as_double,
            {"0.501": 0.501, "3": 3.0, "1e-7": 1e-7, '"-72.5"': -72.5}
            | dict.fromkeys(
                ['"NaN"', '"Infinity"', '"fast"', '"1d"', "true", "[1]", "null"]
            ),
        ),
        (
            json_values.as_boolean,
            {"true": True, "false": False} | dict.fromkeys(['"true"', "1", "null"]),
        ),
        (
            json_values.as_date,
            {'"2024-02-29"': date(2024, 2, 29)}
            | dict.fromkeys(
                ['"2023-02-29"', '"2024"', '"2024-06-01T10:00"', '"0000-01-01"', "5"]
            ),
        ),
        (
            json_values.as_text_list,
            {
                "[]": [],
                '["a", null, 3, {}, ""]': ["a", None, "3", None, ""],
                '"[]"': None,
            },
        ),
        (
            json_values.type_name,
            {
                "null": "null",
                "1": "number",
                "1.5": "number",
                "1e9": "number",
                '"1"': "string",
            }
            | {"false": "boolean", "[]": "array", "{}": "object"},
        ),
        (
            count_or_zero,
            {'"12"': 12, r'"\t12 "': 12, "12": 12}
            | dict.fromkeys(['""', '"3.7"', '"n/a"', "null", "3.7", "true"], 0),
        ),
    ],
)
def test_readers(spark, read, cases):
    assert_evaluates_to(spark, read("parse_json(x)"), "string", cases)


@pytest.mark.parametrize("kind", json_values.READERS)
def test_fast_record_parser_matches_readers(spark, kind):
    scalars = [
        "null",
        "true",
        "0",
        "-7",
        "5.0",
        "1.5",
        "1e3",
        "1e-9",
        "1e999",
        str(2**63),
        "{}",
    ]
    strings = [
        "",
        "a|b",
        "true",
        "1.5",
        "12",
        "NaN",
        "[x]",
        "2024-02-29",
        "2024-2-9",
        "2024",
    ]
    values = [*scalars, *map(json.dumps, strings)]
    values += ["[]", *(f'["a", {value}]' for value in values)]
    records = [f'{{"other": "plain", "v": {value}}}' for value in values]
    df = table(spark, "n int, x string", enumerate(records))
    for projection in json_values.build_record_projections(
        "x", {"other": "string", "v": kind}
    ):
        df = df.selectExpr(*projection)
    expected = evaluate(
        spark, json_values.READERS[kind]("parse_json(x)"), "string", values
    )
    assert df.orderBy("n").select("other", "v").collect() == [
        ("plain", v) for v in expected
    ]


@pytest.mark.parametrize("kind", ["string", "bigint", "double", "boolean", "date"])
def test_fast_validation_rejects_unparseable_values(spark, kind):
    strings = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "true",
        "7",
        "2024-02-29",
        "2023-02-29",
    ]
    values = [
        "true",
        "7",
        "5.0",
        "1e3",
        str(2**63),
        "{}",
        "[]",
        *map(json.dumps, strings),
    ]
    is_valid = json_values.passes_fast_validation(
        """'{"v": ' || x || '}'""", {"v": kind}, required=()
    )
    is_parseable = f"{json_values.READERS[kind]('parse_json(x)')} IS NOT NULL"
    results = evaluate(
        spark, f"struct({is_valid} AS a, {is_parseable} AS b)", "string", values
    )
    assert (True, True) in results and (True, False) not in results


def test_parsing_requires_single_complete_object(spark):
    expression = json_values.as_text(json_values.parse_keys("x", ["a", "b"]) + ".a")
    invalid_inputs = [
        '{"a": "x"',
        '{"a": "x"} tail',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"}, {"a": "y"}',
        '{"a": "x"}]',
        '{"a": "x",}',
        "{'a': 'x'}",
        '{"b": [1, tru], "a": "x"}',
        '{"b": NaN, "a": "x"}',
        '[{"a": "x"}]',
        '{"A": "x"}',
        '"a"',
        "]}",
        "null",
        "",
        None,
    ]
    cases = {' {"z": [], "a": "x"}\n': "x"} | dict.fromkeys(invalid_inputs)
    assert_evaluates_to(spark, expression, "string", cases)
    df = table(spark, "x string", zip(cases))
    for projection in json_values.build_record_projections(
        "x", {"a": "string", "b": "array<string>"}
    ):
        df = df.selectExpr(*projection)
    assert dict(df.select("x", "a").collect()) == cases


@st.composite
def damaged_json(draw):
    scalars = (
        st.none() | st.booleans() | st.integers() | st.text('a"\\,]}é', max_size=4)
    )
    values = st.recursive(
        scalars,
        lambda inner: st.lists(inner) | st.dictionaries(st.sampled_from("kl"), inner),
    )
    payload = json.dumps(draw(st.lists(values, max_size=3)))
    start = draw(st.integers(0, len(payload)))
    end = draw(st.integers(start, len(payload)))
    return (
        payload[:start]
        + draw(st.sampled_from(["", ",", "]", "}", '"', " "]))
        + payload[end:]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_json(), min_size=25, max_size=40))
def test_json_validation_matches_python_parser(spark, payloads):
    def get_array_size(payload):
        try:
            value = json.loads(payload)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    size_expr = f"array_size({json_values.parse('x', 'array<variant>')})"
    assert evaluate(spark, size_expr, "string", payloads) == [
        get_array_size(p) for p in payloads
    ]


@pytest.mark.parametrize(
    ("expression", "kind", "cases"),
    [
        (
            music.release_date("x"),
            "string",
            {
                "2015": date(2015, 1, 1),
                "1999-07": date(1999, 7, 1),
                "2021-03-05": date(2021, 3, 5),
            }
            | dict.fromkeys(
                ["2020-02-30", "", "unknown", "0000", "0000-00-00", "2020-1", "2020\n"]
            ),
        ),
        (
            music.popularity_normalised("NULL", "x"),
            "bigint",
            {
                None: 4,
                -5: 4,
                0: 4,
                1: 4,
                10: 14,
                1000: 41,
                18_000_000: 99,
                2**63 - 1: 100,
            },
        ),
        (
            music.popularity_score("7", "x"),
            "string",
            {"lastfm": None, "Lastfm": 7, "deezer": 7, None: 7},
        ),
        (
            music.duration_in_ms("x", "'lastfm'"),
            "bigint",
            {200: 200_000, None: 0, 2**62: None},
        ),
        (music.duration_in_ms("x", "NULL"), "bigint", {200: 200, None: None}),
        (
            music.duration_minutes("x"),
            "bigint",
            {60_300: 1.01, 60_299: 1.0, -60_300: -1.01},
        ),
        (
            music.mood_score("x", "0.5D"),
            "double",
            {0.501: 0.501, -0.501: -0.001, None: None, 1e300: 5e299},
        ),
        (
            music.era_bucket("x"),
            "int",
            {1989: "Classic (pre-1990)", 1990: "90s", 2000: "2000s", 2010: "2010s"}
            | {2019: "2010s", 2020: "Recent (2020+)", None: "Unknown Era"},
        ),
        (
            music.tempo_category("x"),
            "double",
            {
                69.9: "Slow",
                70: "Moderate",
                120: "Fast",
                160: "Very Fast",
                None: "No Data",
            },
        ),
        (
            music.mode_label("x"),
            "bigint",
            {1: "Major", 0: "Minor", 2: "Unknown", None: "Unknown"},
        ),
        (
            text.name_key("x"),
            "string",
            {" NOVA ": "nova", "\tÉ  a": "\té  a", "İ": "İ".lower(), "ΟΔΟΣ": "οδος"},
        ),
        (text.strip("x"), "string", {" \t a  b　\n": "a  b", " ": ""}),
        (
            music.content_hash("'nova'", "x", "80L", "1000L"),
            "string",
            {"pop, rock": "c1692bcb49f2b0c7a22a664f8ea58c01"},
        ),
        (
            music.content_hash("'echo'", "x", "0L", "0L"),
            "string",
            dict.fromkeys(["", None], "5799fe442a119b3d0afe67bbe41c85ee"),
        ),
    ],
    ids=lambda value: "",
)
def test_business_rules(spark, expression, kind, cases):
    assert_evaluates_to(spark, expression, kind, cases)


def test_genre_lists(spark):
    genre_lists = [["pop", "rock"], [], ["", "rock"], [None, "rock"], None]
    genre_strings = evaluate(
        spark, music.genres_text("x"), "array<string>", genre_lists
    )
    primary_genres = evaluate(
        spark, music.primary_genre("x"), "array<string>", genre_lists
    )
    assert genre_strings == ["pop, rock", "", ", rock", ", rock", None]
    assert primary_genres == ["pop", *["Unknown"] * 4]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([0.7, 0.501, None], 0.601),
        ([-0.7, -0.501], -0.601),
        ([None], None),
        ([1e300, 1.0], 5e299),
    ],
)
def test_means_round_ties_away_from_zero(spark, values, mean):
    df = table(spark, "x double", [(value,) for value in values])
    assert df.selectExpr(exact.mean("x", 3)).first()[0] == mean


def test_quoting_preserves_literals_and_identifiers(spark):
    unescaped = "rock 'n' roll \\ `x`"
    column = f"{text.literal(unescaped)} AS {text.quote_identifier(unescaped)}"
    assert spark.range(1).selectExpr(column).first().asDict() == {unescaped: unescaped}
