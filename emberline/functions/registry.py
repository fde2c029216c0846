"""Register user-defined scalar and table functions for use from the DataFrame API and SQL."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, call_function, udtf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from emberline.functions.text import escape_regex

# Id hash parameters: multiplier per code unit, default scale factor, and final offset.
_HASH_BASE = 31
HASH_FACTOR = 23
_HASH_OFFSET = -10_000

# Four hexadecimal digits are one UTF-16 code unit.
TEXT_HASH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS INT
RETURN aggregate(
  regexp_extract_all(hex(encode(text, 'UTF-16BE')), '....', 0),
  0L,
  (code, unit) -> (code * {base} + bigint(conv(unit, 16, 10))) & 4294967295,
  code -> int(((code * {factor} + {offset} + 2147483648) & 4294967295) - 2147483648))
"""

# Drops trailing empty tokens. Avoids lambdas because Spark does not support codegen for them.
WORD_SPLIT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING)
RETURNS TABLE (pos INT, word STRING, word_length INT)
RETURN
  SELECT place + 1, word,
         if(octet_length(word) = length(word), length(word), shiftright(octet_length(encode(word, 'UTF-16BE')), 1))
  FROM (
    SELECT posexplode(
      CASE WHEN NOT endswith(text, {separator}) THEN {tokens}
           ELSE slice({tokens}, 1, size({tokens}) + 1 - int(
                  array_position(reverse({tokens}), try_element_at(array_remove({tokens}, ''), -1))))
      END) AS (place, word)
  )
"""


def register_scalar_function(
    spark: SparkSession, name: str, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Register a deterministic Python function as the SQL UDF ``name`` and return it for use with DataFrames.

    Values are sent to Python in Arrow batches. A null argument yields null without calling the function. A function
    with a single non-nested argument is called once per distinct value in a batch.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_rows(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if None in values else func(*values) for values in rows], arrow_type
        )

    def evaluate(*columns: pa.Array) -> pa.Array:
        if len(columns) > 1 or pa.types.is_nested(columns[0].type):
            return evaluate_rows(*columns)
        encoded = columns[0].dictionary_encode()
        return evaluate_rows(encoded.dictionary).take(encoded.indices)

    return spark.udf.register(name, arrow_udf(evaluate, return_type))


def register_table_function(
    spark: SparkSession,
    name: str,
    func: Callable[..., Iterable[tuple]],
    return_type: str,
) -> None:
    """Register a Python function that yields zero or more rows as a UDTF for ``LATERAL`` and :func:`join_lateral`."""

    class TableFunction:
        def eval(self, *values):
            yield from func(*values)

    spark.udtf.register(name, udtf(TableFunction, returnType=return_type))


def join_lateral(df: DataFrame, func_name: str, *columns: str) -> DataFrame:
    """Lateral join each row to the output of a registered table function, dropping rows that produce no output."""
    call_sql = f"{quote_identifier(func_name)}({', '.join(f'input.{quote_identifier(column)}' for column in columns)})"
    return df.sparkSession.sql(
        f"SELECT * FROM {{rows}} AS input, LATERAL {call_sql}", rows=df
    )


def text_hash(text: str, factor: int = HASH_FACTOR) -> int:
    """Return the JVM string hash, scaled and offset, as a signed 32-bit integer."""
    hash_code = 0
    for code_unit in memoryview(text.encode("utf-16")).cast("H")[1:]:
        hash_code = (hash_code * _HASH_BASE + code_unit) & 0xFFFFFFFF
    return (hash_code * factor + _HASH_OFFSET + 2**31) % 2**32 - 2**31


def register_text_hash(
    spark: SparkSession, name: str, factor: int = HASH_FACTOR
) -> Callable[..., Column]:
    """Register :func:`text_hash` with a fixed factor. It is implemented in SQL, so it needs no Python worker."""
    hash_params = {
        "base": _HASH_BASE,
        "factor": (factor + 2**31) % 2**32 - 2**31,
        "offset": _HASH_OFFSET,
    }
    spark.sql(TEXT_HASH_FUNCTION_SQL.format(name=quote_identifier(name), **hash_params))
    return partial(call_function, quote_identifier(name))


def register_word_split(spark: SparkSession, name: str, separator: str) -> None:
    """Register a table function that splits text into ``(pos, word, word_length)``, with lengths in UTF-16 code units.

    It is implemented in SQL, so Catalyst inlines it and the lateral join needs no Python worker or shuffle.
    """
    tokens_sql = f"split(text, {_quote_string_literal(escape_regex(separator))})"
    spark.sql(
        WORD_SPLIT_FUNCTION_SQL.format(
            name=quote_identifier(name),
            separator=_quote_string_literal(separator),
            tokens=tokens_sql,
        )
    )


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
