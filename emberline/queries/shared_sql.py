"""Shared DuckDB SQL fragments for building expected results."""

VALID_READINGS_SQL = "(SELECT * FROM readings WHERE id IS NOT NULL AND epoch_s IS NOT NULL AND isfinite(temperature))"

# Valid readings with a ``highest`` column: the maximum event time over all earlier arrivals.
READINGS_WITH_PRIOR_MAX_TIME_SQL = f"""(
  SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
  FROM {VALID_READINGS_SQL})"""

# Regex patterns that match valid and truncated UTF-8 sequences in hex-encoded bytes.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.)"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_TRUNCATED_SEQUENCE = (
    f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?"
)

# Sensor topic messages, with the payload decoded into ``line``.
SENSOR_MESSAGES_SQL = f"""(
  SELECT partition_no, msg_offset,
         CASE WHEN payload IS NOT NULL THEN coalesce(array_to_string(list_transform(
           regexp_extract_all(hex(payload), '(?:{_UTF8_VALID_SEQUENCE})+|{_UTF8_TRUNCATED_SEQUENCE}|..'),
           lambda part: decode(unhex(if(regexp_full_match(part, '(?:{_UTF8_VALID_SEQUENCE})+'), part, 'EFBFBD')))), ''), '')
           END AS line
  FROM topic_messages WHERE topic = 'sensor')"""

_CSV_FIELD = r'("(?:[^"]|"")*"|(?:[^",\r\n][^,\r\n]*)?)'


def floor_sql(value: str, step: int | str) -> str:
    """Build SQL that rounds ``value`` down to a multiple of ``step``."""
    return f"({value} - (({value} % {step}) + {step}) % {step})"


def tokens_sql(text: str, separator: str) -> str:
    """Build SQL that splits ``text`` on ``separator`` and drops trailing empty tokens."""
    trimmed = f"rtrim({text}, '{separator}')"
    return f"CASE WHEN {text} <> '' AND {trimmed} = '' THEN [] ELSE string_split({trimmed}, '{separator}') END"


def decimal_text_sql(value: str) -> str:
    """Build SQL that formats a double with the fewest digits, using scientific notation outside [0.001, 10^7)."""
    digits = f"trim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = f"split_part(printf('%.14e', {value}), 'e', 2)::INT"
    return f"""CASE WHEN isnan({value}) THEN 'NaN'
         WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
         WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
         ELSE if({value} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
              || 'E' || {exponent} END"""


def long_record_sql(id_expr: str = "id") -> str:
    """Build SQL that renders a reading in the long record format."""
    return f"""'SensorReading1{{id=''' || coalesce({id_expr}, 'null') || ''', timestamp='
    || coalesce(epoch_s::VARCHAR, 'null') || ', temperature='
    || coalesce({decimal_text_sql("temperature")}, 'null') || '}}'"""


def short_record_sql() -> str:
    """Build SQL that renders a reading in the short record format."""
    return f"""'SensorReading(' || id || ',' || epoch_s || ',' || {decimal_text_sql("temperature")} || ')'"""


def parsed_lines_sql(source: str) -> str:
    """Build SQL that parses the ``line`` column of ``source`` into reading columns and an ``is_good`` flag."""
    return _apply_schema_sql(
        source,
        [_trimmed_sql(f"string_split(line, ',')[{index}]") for index in (1, 2, 3)],
    )


def parsed_csv_sql(source: str) -> str:
    """Build SQL like :func:`parsed_lines_sql`, but for strict three-field CSV records."""
    record_pattern = rf"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}[\r\n]*$"
    raw_fields = [
        f"regexp_extract(line, '{record_pattern}', {index})" for index in (1, 2, 3)
    ]
    fields = [
        f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field})"""
        for field in raw_fields
    ]
    return _apply_schema_sql(source, [fields[0], *map(_trimmed_sql, fields[1:])])


def _trimmed_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _apply_schema_sql(source: str, fields: list[str]) -> str:
    return rf"""(
  SELECT *, if(is_good, f1, NULL) AS id, if(is_good, try_cast(f2 AS BIGINT), NULL) AS epoch_s,
         if(is_good, try_cast(f3 AS DOUBLE), NULL) AS temperature
  FROM (
    SELECT *, coalesce(regexp_full_match(f2, '[+-]?\d+') AND try_cast(f2 AS BIGINT) IS NOT NULL
                       AND regexp_full_match(f3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(try_cast(f3 AS DOUBLE)), false) AS is_good
    FROM (SELECT *, {fields[0]} AS f1, {fields[1]} AS f2, {fields[2]} AS f3 FROM {source})))"""


VALID_LINES_SQL = f"(SELECT * FROM {parsed_lines_sql('sensor_lines')} WHERE is_good)"
VALID_CSV_LINES_SQL = f"(SELECT * FROM {parsed_csv_sql('sensor_lines')} WHERE is_good)"
VALID_MESSAGES_SQL = (
    f"(SELECT * FROM {parsed_lines_sql(SENSOR_MESSAGES_SQL)} WHERE is_good)"
)
