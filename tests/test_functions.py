"""Tests for column expressions using synthetic values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from clinicatlas.functions import contacts, geo, hours, locations, pairs, text, times
from clinicatlas.functions.json_members import parse_json_members
from clinicatlas.functions.substrings import first_containing
from clinicatlas.schemas import PAIRS_TYPE
from tests.helpers import make_df, collect_sorted_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input in ``cases`` to its expected value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = make_df(spark, f"n int, value {data_type}", enumerate(cases))
        results = collect_sorted_tuples(
            input_df.select("n", expression("value").alias("result"))
        )
        assert dict(zip(cases, (result for _, result in results))) == cases

    return assert_cases


def test_strip_trims_unicode_whitespace(check):
    check(
        text.strip,
        {"\t a b\xa0\u3000\n": "a b", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_title_case_starts_a_word_after_any_non_letter(check):
    check(
        text.title_case,
        {
            "d'ar-by 3rd": "D'Ar-By 3Rd",
            " ÉTANG_NOIR\n": " Étang_Noir\n",
            "": "",
            None: None,
        },
    )


def test_time_functions_use_utc_regardless_of_session_timezone(check):
    timestamp = datetime(2026, 3, 8, 0, 5, 9, 999999, tzinfo=UTC)
    check(times.utc_date, {timestamp: date(2026, 3, 8)}, "timestamp")
    check(times.format_utc_timestamp, {timestamp: "20260308_000509"}, "timestamp")
    invalid_timestamps = [
        "2026-02-29 00:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08 23:59:60",
        "0000-01-01 00:00:00",
    ]
    dst_gap_cases = {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC)}
    check(
        lambda col_name: times.parse_utc(F.col(col_name)),
        dst_gap_cases | dict.fromkeys(invalid_timestamps),
    )


def test_normalizes_phone_email_and_host(check):
    check(
        contacts.normalize_phone,
        {
            "+1 (555) 010-0001": "5550100001",
            "1550100001": "1550100001",
            "25550100001": None,
        },
    )
    check(
        contacts.normalize_email,
        {
            " A@B.example?to=c@d": "a@b.example",
            "a b@c": None,
            "a@b@c": None,
            "@b": None,
        },
    )
    check(
        contacts.extract_host,
        {
            " HTTP://www.www.A.example:80/": "www.a.example",
            "a.example": None,
            "https://www.": None,
        },
    )


def test_parse_decimal_accepts_only_plain_decimal_notation(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "1e3", "3,2", "3 mi", "+1", ".5", "1.", "", None]
    )
    check(geo.parse_decimal, {"\xa0-1.50\n": -1.5, "007": 7.0} | invalid_cases)


def test_haversine_across_antimeridian_and_between_poles(spark):
    df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(0, 179.5, 0, -179.5), (90, 0, -90, 77)],
    )
    miles = collect_sorted_tuples(
        df.select(geo.haversine_miles("a", "b", "c", "d").alias("miles"))
    )
    assert [value for (value,) in miles] == pytest.approx([69.094, 12436.937], abs=1e-3)


def test_parses_weekdays_and_opening_hours(check):
    check(hours.parse_weekday, {"MON": 1, "Sunday": 7, "Tues": None, None: None})
    invalid_cases = dict.fromkeys(
        ["9am-5pm,", "13pm-2pm", "9:60am-1pm", "byappointment", None],
        (("unparsed", None, None),),
    )
    valid_cases = {
        "closed": (("closed", None, None),),
        "open24hours": (("open", 0, 1440),),
        "12am-12:30pm,06pm\u20138am": (("open", 0, 750), ("open", 1080, 1920)),
    }
    check(hours.parse_opening_hours, valid_cases | invalid_cases)


def test_deduplicate_labels_keeps_first_position_and_last_value(check):
    check(
        pairs.deduplicate_labels,
        {
            (("a", "1"), ("b", "2"), ("a", "3")): (("a", "3"), ("b", "2")),
            (): (),
            None: None,
        },
        PAIRS_TYPE,
    )


def test_pairs_round_trip_as_python_literals(check):
    characters = [
        *map(chr, range(0x250)),
        "\u2028",
        "\ufeff",
        "\ue000",
        "😀",
        "\U000e0001",
        "'\"",
        "', '",
        "\\x41",
    ]
    cases = {((char, f"a{char}b"),): repr({char: f"a{char}b"}) for char in characters}
    check(
        pairs.serialize_pairs,
        cases | {(): "{}", (("a", None),): "{}", None: None},
        PAIRS_TYPE,
    )
    check(pairs.parse_pairs, {literal: items for items, literal in cases.items()})


def test_parse_pairs_handles_malformed_and_very_long_input(check):
    malformed = [
        "{'a': 'b'",
        "{'a': 'b'} ",
        "{'a': b}",
        "{'a' 'b'}",
        "{'a': '\\U00110000'}",
        "{'a': 'b',}",
        "x",
    ]
    long_pairs = (("label", "it's\n" * 20_000), *((str(n), "") for n in range(5000)))
    check(
        pairs.parse_pairs,
        dict.fromkeys(malformed)
        | {repr(dict(long_pairs)): long_pairs, "{'a': '\\ud800'}": (("a", "?"),)},
    )


def evaluate_on_arrays(spark, json_arrays, expression) -> list:
    df = make_df(spark, "n int, array string", enumerate(json_arrays)).withColumn(
        "plain", locations.normalize_json_array("array")
    )
    df = df.withColumn("entries", locations.parse_entries("plain"))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("n", expression.alias("result"))
        )
    ]


def test_location_arrays_must_be_strict_json(spark):
    invalid = [
        "[{'a':1}]",
        "[{},]",
        '[{"lat":NaN}]',
        '[{"lat":01}]',
        "[{}], z = [4]",
        "[{}]]",
        '[{"name":"\t"}]',
        '["a]',
    ]
    invalid += ['[{"name":"a\\u00","lat":1}]', '[{"name":"a\n}]', "[{}],[{}]"]
    expected_counts = dict.fromkeys(invalid) | {
        "[]": 0,
        "[1, null, {}]": 3,
        '[ {"a": [1, {"b": 2}]} ]': 1,
    }
    assert evaluate_on_arrays(
        spark, expected_counts, locations.entry_count("array", "entries")
    ) == list(expected_counts.values())


def test_entries_distinguish_missing_from_null_and_preserve_number_format(spark):
    entry = '{"name":" A\\n", "phone":null, "lat":1.50, "lng":"2.0", "distance":1E2, "icon":true}'
    json_array = f'[{{"name":"Your Location"}}, {entry}, {{}}]'
    expected = (("A", "N/A", None, "1.50", "2.0", "1E2", "true"), ("N/A",) * 7)
    assert evaluate_on_arrays(
        spark, [json_array], locations.entries_to_records("entries")
    ) == [expected]


def test_entries_preserve_raw_json_of_nested_values_and_resolve_escaped_keys(spark):
    nested_values = [
        "[1.10,2]",
        '{"z":1.50,"a":1e2}',
        '{"lat":1.50}',
        '{"a":1,"a":2}',
        '[ "]", {"é" : [ ]} ]',
    ]
    json_arrays = [f'[{{"lat":{value}}}]' for value in nested_values] + [
        '[{"l\\u0061t":3.20}]'
    ]
    latitude_col = locations.entries_to_records("entries")[0]["latitude"]
    assert evaluate_on_arrays(spark, json_arrays, latitude_col) == [
        *nested_values,
        "3.20",
    ]


def test_entries_must_be_objects_with_string_names(spark):
    cases = dict.fromkeys(
        ["[null]", '["x"]', '[{"name":null}]', '[{"name":7}]', '[{"name":["x"]}]'],
        False,
    )
    cases |= {'[{"name":"7"}, {}]': True, "[]": True}
    assert evaluate_on_arrays(
        spark, cases, locations.entries_are_valid("entries")
    ) == list(cases.values())


def test_parse_json_members_preserves_raw_values(check):
    invalid = [
        None,
        "",
        "[]",
        '{"a": [1]',
        '{"a": 1,}',
        '{"a": 1} x',
        "{1: 2}",
        '{"a": NaN}',
        '{"a":' + "[" * 10**5,
    ]
    valid_cases = {
        " {} ": (),
        '{"a": 1, "\\u00e9": [ 1.50 ], "a": "[1]"}\n': (
            ("a", '"[1]"', None),
            ("é", "[ 1.50 ]", 1),
        ),
    }
    check(parse_json_members, dict.fromkeys(invalid) | valid_cases)


def test_first_containing(check):
    names = ("Oak Annex", "Oak", "", "a.c", "Oak Annex 😀")
    matches = tuple(
        (name, position, names[position - 1])
        for name, position in zip(names, (1, 1, 1, 4, 5))
    )
    check(
        first_containing,
        {names: matches, ("",): (("", 1, ""),), (): (), None: None},
        "array<string>",
    )
