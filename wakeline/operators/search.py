"""Binary search in an array column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.functions.parsing import with_columns_evaluated_once


def with_rank(
    df: DataFrame, output_col: str, value: str, sorted_array: str, max_length: int
) -> DataFrame:
    """Add ``output_col``: the number of array elements <= ``value``, or 0 for a null array.

    ``value`` and ``sorted_array`` are SQL expressions. Arrays must be in ascending order and have
    at most ``max_length`` elements.

    The search is a chain of projections rather than a higher-order function. This keeps it in the
    same codegen stage as the broadcast join that supplies the array, so the array is not copied.
    """
    df = df.selectExpr("*", "0 AS _rank")
    for bit in reversed(range(max_length.bit_length())):
        can_advance = f"get({sorted_array}, _rank + {(1 << bit) - 1}) <= {value}"
        df = df.selectExpr(
            "* EXCEPT (_rank)", f"_rank + IF({can_advance}, {1 << bit}, 0) AS _rank"
        )
    # Block predicate pushdown: a filter would double in size with every projection it passed.
    return with_columns_evaluated_once(df, {output_col: "_rank"}).drop("_rank")
