"""Permissive parsing of untrusted text: malformed values become null and never fail a job."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_unread"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_YEAR_PREFIX_PATTERN = r"^ *\d{4}(-| *$)"
_NAIVE_TIMESTAMP_PATTERN = r"^ *[\d-]+([T ][\d:.]+)? *$"
_SCIENTIFIC_NOTATION_PATTERN = (
    r"^[\x00- ]*+[+-]?(?=\.?\d)(\d*+)\.?(\d*+)[eE]([+-]?\d++)[\x00- ]*+\z"
)


def decode_utf8(binary_expr: str) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return F.expr(f"make_valid_utf8(CAST({binary_expr} AS string))")


def build_try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, or null on failure.

    Timestamps without a time zone are treated as UTC. Timestamps must start with a four-digit year:
    Spark would otherwise assign today's date to a bare time and parse a six-digit number as a year.
    """
    if data_type.startswith("decimal"):
        expr = _build_exponent_guard_sql(expr, *map(int, re.findall(r"\d+", data_type)))
    cast_sql = f"try_cast({expr} AS {data_type})"
    if data_type != "timestamp":
        return cast_sql
    utc_cast_sql = f"try_cast(CAST(try_cast({expr} AS timestamp_ntz) AS string) || 'Z' AS timestamp)"
    # The first branch is a fast path that skips regex matching for the most common format.
    return f"""CASE
        WHEN endswith({expr}, 'Z') AND substr({expr}, 5, 1) = '-' THEN {cast_sql}
        WHEN {expr} NOT RLIKE r'{_YEAR_PREFIX_PATTERN}' THEN NULL
        ELSE IF({expr} RLIKE r'{_NAIVE_TIMESTAMP_PATTERN}', {utc_cast_sql}, {cast_sql})
    END"""


def _build_exponent_guard_sql(expr: str, precision: int, scale: int) -> str:
    """Build SQL that maps scientific notation to 0 on decimal underflow, or null on overflow.

    Without this guard, even ``try_cast`` expands extreme exponents until it overflows and fails.
    """
    digits = f"regexp_replace({expr}, r'{_SCIENTIFIC_NOTATION_PATTERN}', '$1$2')"
    fraction, exponent = (
        f"regexp_extract({expr}, r'{_SCIENTIFIC_NOTATION_PATTERN}', {n})"
        for n in (2, 3)
    )
    num_significant = f"length(trim(LEADING '0' FROM {digits}))"
    magnitude = (
        f"{num_significant} - length({fraction}) + try_cast({exponent} AS double)"
    )
    return f"""CASE
        WHEN NOT (contains({expr}, 'e') OR contains({expr}, 'E')) THEN {expr}
        WHEN {expr} NOT RLIKE r'{_SCIENTIFIC_NOTATION_PATTERN}' THEN NULL
        WHEN {num_significant} = 0 OR {magnitude} < -{scale} THEN '0'
        WHEN {magnitude} <= {precision} THEN {expr}
    END"""


def with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns whose SQL expressions are evaluated exactly once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Spark
    does not push such filters through a generator, so wrapping expensive expressions in a
    single-row generator prevents repeated evaluation.
    """
    if not column_exprs:
        return df
    fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return df.selectExpr("*", f"inline_outer(array(struct({fields})))")


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: Column, schema: str
) -> DataFrame:
    """Parse ``json_col`` into a new struct column named ``output_col``.

    A field with a type mismatch becomes null without affecting the other fields. All fields are
    null if the input is not a well-formed JSON object.
    """
    parsed = F.from_json(
        json_col, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )
    # from_json also returns partial results for malformed JSON, so reparse the few records flagged
    # as corrupt to distinguish type mismatches from syntax errors.
    corrupt_record = f"_lenient.{_CORRUPT_RECORD_COLUMN}"
    validated_sql = f"IF({corrupt_record} IS NULL OR try_parse_json({corrupt_record}) IS NOT NULL, _lenient, NULL)"
    return with_columns_evaluated_once(
        df.withColumn("_lenient", parsed), {output_col: validated_sql}
    ).drop("_lenient")


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, object, array or "null"."""
    return json_type_name(F.schema_of_variant(variant))


def json_type_name(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    base_type = F.lower(F.substring_index(variant_schema, "<", 1))
    return (
        F.when(base_type.isin("string", "boolean", "object", "array"), base_type)
        .when(base_type == "void", "null")
        .when(base_type.isNotNull(), "number")
    )


def json_object_to_map(variant: Column, path: str) -> Column:
    """Extract the object at ``path`` in a variant as a map, or null if it is not an object."""
    return F.try_variant_get(variant, path, "map<string, variant>")
