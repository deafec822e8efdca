"""Reconcile every message in a log against the outputs of a replication run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.messages import IS_DELETE, POSITION_COLUMNS
from wakeline.operators.changes import flatten, get_latest_changes, union_all
from wakeline.operators.validation import prune_payloads, validate
from wakeline.spec import TableSpec
from wakeline.workspace import materialize

OUTCOMES = (
    "stored",
    "deleted",
    "superseded",
    "dead_lettered",
    "set_aside",
    "without_op",
)
UNACCOUNTED = "unaccounted"


def classify_message_outcomes(
    log: DataFrame,
    spec: TableSpec,
    replica: DataFrame,
    dead_letters: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Return each message's position and outcome (``fate``): one of ``OUTCOMES`` or ``UNACCOUNTED``.

    A key's latest change must be reflected in the replica, an invalid message must appear in
    ``dead_letters``, and an upsert that the target cannot store must appear in ``quarantine``.
    """
    validated = materialize(prune_payloads(validate(log, spec), spec).drop("raw_value"))
    row_sql = f"struct({', '.join(spec.columns)})"
    replica_outcome_sql = f"""CASE
        WHEN {IS_DELETE} THEN IF(_found IS NULL, 'deleted', '{UNACCOUNTED}')
        ELSE IF(_found <=> {row_sql}, 'stored', '{UNACCOUNTED}')
    END AS outcome"""
    latest_changes = get_latest_changes(flatten(validated, spec), spec)
    compared = latest_changes.join(
        replica.selectExpr(spec.key, f"{row_sql} AS _found"), spec.key, "left"
    )
    expected_outcome_sql = """CASE
        WHEN is_change THEN 'superseded'
        WHEN error_type IS NOT NULL THEN 'dead_lettered'
        ELSE IF(op IS NULL, 'without_op', 'set_aside')
    END AS due"""
    # A single aggregation by position combines all sources and deduplicates redelivered messages.
    combined = union_all(
        [
            validated.selectExpr(*POSITION_COLUMNS, expected_outcome_sql),
            compared.selectExpr(*POSITION_COLUMNS, replica_outcome_sql),
            dead_letters.selectExpr(*POSITION_COLUMNS, "true AS in_letters"),
            quarantine.selectExpr(*POSITION_COLUMNS, "true AS in_quarantine"),
        ]
    )
    final_outcome_sql = f"""CASE
        WHEN due = 'dead_lettered' AND in_letters IS NULL THEN '{UNACCOUNTED}'
        WHEN due = 'set_aside' AND in_quarantine IS NULL THEN '{UNACCOUNTED}'
        ELSE coalesce(outcome, due)
    END AS fate"""
    aggregates = (
        F.max(name).alias(name)
        for name in combined.columns
        if name not in POSITION_COLUMNS
    )
    per_message = combined.groupBy(*POSITION_COLUMNS).agg(*aggregates)
    return per_message.filter("due IS NOT NULL").selectExpr(
        *POSITION_COLUMNS, final_outcome_sql
    )


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Count the messages in each log partition, in total (``messages``) and by outcome."""
    counts = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in (*OUTCOMES, UNACCOUNTED)
    )
    return classified.groupBy("msg_partition").agg(
        F.count("*").alias("messages"), *counts
    )
