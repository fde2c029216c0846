"""Column expressions for splitting, trimming, measuring and formatting strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    btrim,
    concat,
    encode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    shiftright,
    split,
    transform,
    when,
)

# Every character up to and including the space, U+0020.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_blanks(text: Column) -> Column:
    """Trim spaces and control characters from both ends. Other whitespace, such as a no-break space, is preserved."""
    return btrim(text, lit(_TRIM_CHARS))


def split_tokens(text: Column, separator: str) -> Column:
    """Split on a literal separator, dropping trailing empty tokens but keeping leading and interior ones.

    An empty string yields one empty token. A string containing only separators yields no tokens.
    """
    if len(separator) != 1:
        return split_on_pattern(text, escape_regex(separator))
    trimmed = when(text.endswith(separator), rtrim(text, lit(separator))).otherwise(
        text
    )
    return when((trimmed == "") & (text != ""), array()).otherwise(
        split(trimmed, escape_regex(separator))
    )


def split_on_pattern(text: Column, pattern: str) -> Column:
    """Like :func:`split_tokens`, but split on a regular expression."""
    tokens = split(text, pattern)
    non_empty_positions = transform(
        tokens, lambda token, index: when(token != "", index + 1).otherwise(0)
    )
    return when(text == "", tokens).otherwise(
        F.slice(tokens, 1, array_max(non_empty_positions))
    )


def split_words(text: Column, separator: str = " ") -> Column:
    """Split on a literal separator and drop all empty tokens."""
    return array_remove(split(text, escape_regex(separator)), "")


def escape_regex(separator: str) -> str:
    """Return a regular expression that matches ``separator`` literally."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return re.escape(separator)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, as in the JVM and JavaScript. Characters above U+FFFF count as two."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, length(text)).otherwise(
        shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    )


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def format_template(template: str, *values: Column) -> Column:
    """Substitute the values into the template's ``{}`` placeholders. Return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), lit(suffix)]
    return concat(*parts)
