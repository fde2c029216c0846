import math
import random
import re
import struct
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, unix_millis

from emberline.functions import numbers, records, registry, text, times
from emberline.operators.parsing import (
    get_rejected_records,
    get_valid_records,
    parse_csv,
    parse_lines,
)
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df


def evaluate(spark, function, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows_of(df.select(function(col("value"))))]


@pytest.mark.parametrize("separator", [",", " ", ".", "|", "\\", "'", "::", "🌡"])
def test_split_drops_only_trailing_empty_tokens(spark, separator):
    texts = [
        sample.replace(",", separator) for sample in ("a,,b,,", ",a", ",,", "", "a")
    ] + [None]
    expected = [("a", "", "b"), ("", "a"), (), ("",), ("a",), None]
    assert (
        evaluate(spark, lambda value: text.split_tokens(value, separator), texts)
        == expected
    )

    registry.register_word_split(spark, "words", separator)
    joined_df = registry.join_lateral(
        make_df(spark, [(sample,) for sample in texts], "text STRING"), "words", "text"
    )
    expected_rows = [
        (sample, position, word, len(word))
        for sample, tokens in zip(texts, expected)
        for position, word in enumerate(tokens or (), 1)
    ]
    assert_same_rows(joined_df, expected_rows)


def test_split_on_pattern(spark):
    assert evaluate(
        spark, lambda value: text.split_on_pattern(value, r"\s+"), [" a \tb "]
    ) == [("", "a", "b")]


def test_length_counts_utf16_units(spark):
    assert evaluate(spark, text.utf16_length, ["", "传😀", None]) == [0, 3, None]


def test_invalid_bytes_become_replacement_characters(spark):
    # Synthetic corrupted payloads.
    rng = random.Random(0)
    payloads = [
        bytes(rng.choices(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe5\xed\xf0\xf4\xff", k=5))
        for _ in range(2000)
    ]
    assert evaluate(spark, text.decode_utf8, payloads, "BINARY") == [
        p.decode(errors="replace") for p in payloads
    ]


def test_decimal_text_formats_edge_cases(spark):
    expected = {
        30.0: "30.0",
        -4.25: "-4.25",
        -0.0: "-0.0",
        0.001: "0.001",
        0.00099: "9.9E-4",
        9999999.0: "9999999.0",
    }
    expected |= {1e7: "1.0E7", 2e23: "2.0E23", 1e100: "1.0E100", 5e-324: "5.0E-324"}
    expected |= {math.nan: "NaN", -math.inf: "-Infinity", None: None}
    assert evaluate(spark, numbers.decimal_text, expected, "DOUBLE") == list(
        expected.values()
    )


def test_decimal_text_is_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    values = [10 ** rng.uniform(-6, 30) for _ in range(5000)]
    values += [
        float(f"{rng.randint(1, 999)}e{rng.randint(-40, 40)}") for _ in range(5000)
    ]
    values += [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(8 * 5000))
        if math.isfinite(value)
    ]
    for value, formatted in zip(
        values, evaluate(spark, numbers.decimal_text, values, "DOUBLE")
    ):
        assert float(formatted) == value
        digits, shortest_digits = (
            Decimal(literal).normalize().as_tuple().digits
            for literal in (formatted, repr(value))
        )
        assert len(digits) == len(shortest_digits)
        assert re.fullmatch(
            r"-?\d+\.\d+" if 1e-3 <= abs(value) < 1e7 else r"-?\d\.\d+E-?[1-9]\d*",
            formatted,
        )


def test_floor_rounds_toward_negative_infinity(spark):
    values = [-16, -15, -1, 0, 14, 2**63 - 1]
    floored = evaluate(
        spark, lambda value: numbers.floor_to(value, 15), values, "BIGINT"
    )
    assert floored == [v // 15 * 15 for v in values]
    assert evaluate(
        spark, lambda value: numbers.floor_divide(value, 15), values, "BIGINT"
    ) == [v // 15 for v in values]


def test_is_above_returns_false_for_null_and_nan(spark):
    values = [30.0, 30.1, None, math.nan, math.inf]
    actual = evaluate(
        spark, lambda value: numbers.is_above(value, 30), values, "DOUBLE"
    )
    assert actual == [False, True, False, False, True]


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    formatted = evaluate(
        spark,
        lambda value: times.epoch_text_to_date(value, lit("")),
        ["1598952485", "null", "x"],
    )
    assert formatted == ["2020-09-01 09:28:05", "", None]
    date_format = lit(times.DEFAULT_DATE_FORMAT)
    dates = ["2020-11-08 14:32:00", "2020-02-30 00:00:00", "junk"]
    assert evaluate(
        spark, lambda value: times.date_to_epoch_text(value, date_format), dates
    ) == ["1604845920", "", ""]


def test_custom_date_format_round_trips(spark):
    seconds = [-62_135_596_800, -12_219_292_801, -1, 0, 1_741_498_200, 253_402_300_799]
    date_format = "ss.mm.HH (dd.MM.yyyy)"
    formatted = evaluate(
        spark, lambda value: times.format_seconds(value, date_format), seconds, "BIGINT"
    )
    assert (
        evaluate(
            spark, lambda value: times.parse_seconds(value, date_format), formatted
        )
        == seconds
    )


def test_to_timestamp_does_not_infer_epoch_unit(spark):
    def convert_to_millis(unit):
        return evaluate(
            spark,
            lambda value: unix_millis(times.to_timestamp(value, unit)),
            [-1, 2**40],
            "BIGINT",
        )

    assert convert_to_millis("s") == [-1000, None]
    assert convert_to_millis("ms") == [-1, 2**40]
    with pytest.raises(ValueError, match="unit"):
        times.to_timestamp(lit(1), "minutes")


def test_scalar_function_matches_in_dataframe_api_and_sql(spark):
    expected = {
        "sensor_1": -1036134876,
        "sensor_10": -2055108980,
        "": -10000,
        "传😀": 488485045,
        None: None,
    }
    assert evaluate(
        spark, registry.register_text_hash(spark, "id_hash"), expected
    ) == list(expected.values())
    assert evaluate(spark, lambda _: expr("id_hash(value)"), expected) == list(
        expected.values()
    )
    assert evaluate(
        spark, registry.register_text_hash(spark, "id_hash", factor=2), ["a"]
    ) == [2 * 97 - 10000]
    python_udf = registry.register_scalar_function(
        spark, "python_hash", registry.text_hash, "int"
    )
    assert evaluate(spark, python_udf, expected) == list(expected.values())
    texts = [
        "~sensor 0123456789\x00z"[:length] + suffix
        for length in range(21)
        for suffix in ("", "é")
    ]
    assert evaluate(
        spark, registry.register_text_hash(spark, "id_hash"), texts
    ) == list(map(registry.text_hash, texts))


def test_scalar_function_accepts_multiple_arguments(spark):
    registry.register_scalar_function(
        spark, "times_over", lambda word, count: word * count, "string"
    )
    assert evaluate(spark, lambda _: expr("times_over(value, 2)"), ["ab", None]) == [
        "abab",
        None,
    ]


def test_table_function_matches_in_dataframe_api_and_sql(spark):
    registry.register_table_function(
        spark, "letters", lambda word: enumerate(word, 1), "place INT, letter STRING"
    )
    df = make_df(spark, [("ab",), ("",)], "word STRING")
    df.createTempView("words")
    assert_same_rows(
        registry.join_lateral(df, "letters", "word"), [("ab", 1, "a"), ("ab", 2, "b")]
    )
    assert_same_rows(
        spark.sql("SELECT * FROM words, LATERAL letters(word)"),
        [("ab", 1, "a"), ("ab", 2, "b")],
    )


def test_parse_lines_trims_fields_and_preserves_malformed_lines(spark):
    malformed_lines = ["a,1.5,2", "a,12", "", "a,1,NaN"]
    parsed_df = parse_lines(
        make_df(
            spark,
            [(line,) for line in [" a, 12, 1.5,extra", *malformed_lines]],
            "line STRING",
        )
    )
    assert_same_rows(get_valid_records(parsed_df).drop("line"), [("a", 12, 1.5)])
    assert_same_rows(
        get_rejected_records(parsed_df), [(line,) for line in malformed_lines]
    )


@pytest.mark.parametrize("parse", [parse_lines, parse_csv])
def test_strict_parsing_reports_malformed_line_despite_column_pruning(spark, parse):
    assert parse(make_df(spark, [("a,1,2",)], "line STRING"), strict=True).count() == 1
    with pytest.raises(Exception, match="malformed record: a,oops"):
        parse(
            make_df(spark, [("a,1,2",), ("a,oops",)], "line STRING"), strict=True
        ).count()


def test_csv_records_round_trip_with_custom_schema(spark):
    rows = [
        (1, "plain", True),
        (2, 'say "a,b"', False),
        (3, "", True),
        (4, " two\nlines ", False),
    ]
    schema = "number BIGINT, text STRING, flag BOOLEAN"
    line = records.to_csv_record(
        *[col(name).cast("string") for name in ("number", "text", "flag")]
    )
    parsed_df = parse_csv(
        make_df(spark, rows, schema).select(line.alias("line")), schema
    )
    assert_same_rows(get_valid_records(parsed_df).drop("line"), rows)
