"""Comparing a replica with its source: exactly, by checksums, or from a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numbers import floor_divide
from wakeline.functions.rows import differing_columns, group_digest
from wakeline.spec import TableSpec

# A sample is broadcast, so its size is limited.
MAX_SAMPLE_ROWS = 1_000_000


def _as_struct(table: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    return table.selectExpr(spec.key, f"struct({', '.join(spec.columns)}) AS {name}")


def differences(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key on which two tables disagree.

    ``source`` and ``replica`` hold each side's row, null where absent. ``status`` is missing (from
    the replica), extra or different; for the last, ``differing_columns`` names the columns.
    """
    paired = _as_struct(source, spec, "source").join(
        _as_struct(replica, spec, "replica"), spec.key, "full"
    )
    status = F.expr(
        "CASE WHEN replica IS NULL THEN 'missing' WHEN source IS NULL THEN 'extra' "
        "ELSE 'different' END"
    )
    columns = differing_columns("source", "replica", spec.columns)
    return paired.filter("NOT source <=> replica").withColumns(
        {"status": status, "differing_columns": F.when(status == "different", columns)}
    )


def repair_events(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """The events, ready to be encoded, that turn a replica into its source."""
    return differences(source, replica, spec).selectExpr(
        spec.key,
        "decode(status, 'missing', 'c', 'extra', 'd', 'u') AS op",
        "replica AS before",
        "source AS after",
    )


def range_digests(table: DataFrame, spec: TableSpec, width: int) -> DataFrame:
    """The ``row_count`` and ``digest`` of every ``id_range`` of ``width`` keys.

    Each side of a comparison can compute this where its data lies and ship only the result.
    """
    return table.groupBy(floor_divide(F.col(spec.key), width).alias("id_range")).agg(
        F.count("*").alias("row_count"), group_digest(spec.columns).alias("digest")
    )


def compare_digests(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Line up two sides' :func:`range_digests` and say which ranges are ``in_sync``."""
    paired = source.alias("source").join(replica.alias("replica"), "id_range", "full")
    return paired.selectExpr(
        "id_range",
        "coalesce(source.row_count, 0) AS source_rows",
        "coalesce(replica.row_count, 0) AS replica_rows",
        "source.digest AS source_digest",
        "replica.digest AS replica_digest",
        "source.digest <=> replica.digest AS in_sync",
    )


def estimate_drift(
    source: DataFrame,
    replica: DataFrame,
    spec: TableSpec,
    sample_rows: int,
    seed: int = 0,
) -> DataFrame:
    """The share of a sample of source rows that the replica lacks or gets wrong.

    The sample is the rows with the least key hashes, so it is uniform, repeatable and independent
    of row order. Neither table is shuffled. An empty source gives no row.
    """
    if not 0 < sample_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"the sample must have between 1 and {MAX_SAMPLE_ROWS} rows")
    source_rows = source.count()
    draw = F.xxhash64(F.lit(seed), spec.key)
    # Thinning first keeps the tasks' top rows from piling up in one place. The chance that fewer
    # than sample_rows remain is below 1e-40.
    kept_share = (2 * sample_rows + 200) / max(source_rows, 1)
    candidates = _as_struct(source, spec, "source").filter(
        draw / 2.0**64 + 0.5 <= kept_share
    )
    sample = candidates.orderBy(draw, spec.key).limit(sample_rows)

    agreeing = _as_struct(replica, spec, "replica").join(F.broadcast(sample), spec.key)
    tallies = sample.selectExpr("true AS is_drawn").unionByName(
        agreeing.filter("source <=> replica").selectExpr("false AS is_drawn")
    )
    return tallies.selectExpr(
        f"{source_rows}L AS source_rows",
        "count_if(is_drawn) AS sampled_rows",
        "try_divide(sum(IF(is_drawn, 1, -1)), count_if(is_drawn)) AS drift_share",
    ).filter("sampled_rows > 0")
