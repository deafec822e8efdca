"""Base class and helpers for incrementally maintained materialized views."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.changes import latest
from wakeline.operators.positions import (
    build_offset_bitmasks,
    build_partition_range_filter,
)
from wakeline.sinks.store import Store, Table, Transaction
from wakeline.spec import TableSpec
from wakeline.streaming.runner import (
    Generations,
    OpenStream,
    start_foreach_batch,
    supervise_queries,
)
from wakeline.workspace import materialize


class StreamingView(ABC):
    """A materialized view over change streams, with its tables and checkpoint in one directory.

    Each micro-batch is applied as one atomic, idempotent update. The result is therefore
    independent of batch boundaries, row order and replays, even if the checkpoint is lost.

    Pass ``follows`` to override the built-in source table specs. The view then uses their topics,
    rules and ordering, so it stays consistent with replicas built from the same specs.
    """

    # Source tables whose change streams the view consumes.
    follows: tuple[TableSpec, ...]

    def __init__(
        self, spark: SparkSession, folder: str, *, follows: Sequence[TableSpec] = ()
    ) -> None:
        if follows:
            for default_spec, spec in zip(self.follows, follows, strict=True):
                if spec.name != default_spec.name or not spec.schema.startswith(
                    default_spec.schema
                ):
                    raise ValueError(
                        f"{default_spec.name} must begin with its built-in columns"
                    )
            self.follows = tuple(follows)
        self.spark = spark
        self.folder = folder
        self.store = Store(spark, f"{folder}/tables")
        self.generations = Generations()

    @abstractmethod
    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        """Project raw messages to the columns the view needs. Must be stateless."""

    @abstractmethod
    def update(self, tables: Transaction, batch_df: DataFrame) -> None:
        """Merge one micro-batch of extracted rows into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def apply(self, batch_df: DataFrame, _batch_id: int = 0) -> None:
        """Apply and commit one micro-batch of extracted rows."""
        with self.store.transaction() as tables:
            self.update(tables, batch_df)

    def start(
        self,
        open_stream: OpenStream,
        trigger_interval: str | None = None,
        generations: Generations = Generations(),
    ) -> StreamingQuery:
        """Start consuming the raw streams. A single query reads them all, so updates never race."""
        self.generations = generations
        streams = {spec: open_stream(spec) for spec in self.follows}
        checkpoint = generations.checkpoint(self.folder, self.follows)
        return start_foreach_batch(
            self.extract(streams), self.apply, checkpoint, trigger_interval
        )

    def catch_up(self, open_stream: OpenStream) -> DataFrame:
        """Process all available messages and return the view."""
        supervise_queries([self.start(open_stream)])
        return self.read()


def make_combiner(
    agg_function: str, keys: Sequence[str], value_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``Table.combine`` that applies a SQL aggregate, e.g. ``sum``, to each value column."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.expr(f"{agg_function}({c}) AS {c}") for c in value_columns)
        )

    return combine


def versioned_table(
    name: str,
    schema: str,
    keys: tuple[str, ...],
    visible: str = "true",
    ranked_by: tuple[str, ...] = (),
    sorted_by: tuple[str, ...] = (),
) -> Table:
    """Define a table that keeps the latest row per key, by ``ranked_by`` and then ``revision``."""
    combine = partial(latest, keys=keys, order=[*ranked_by, "revision"])
    return Table(name, f"{schema}, revision bigint", keys, combine, visible, sorted_by)


def revise(tables: Transaction, table: Table, rows: DataFrame) -> None:
    """Upsert rows into a :func:`versioned_table`. Expects one row per key."""
    tables.merge(
        table,
        rows.selectExpr("*", f"{tables.version:d}L AS revision"),
        one_per_key=True,
    )


_SEEN_KEYS = ("entity", "generation", "msg_partition", "block")
_SEEN_POSITIONS = Table(
    "seen_positions",
    "entity string, generation int, msg_partition int, block bigint, mask bigint",
    _SEEN_KEYS,
    make_combiner("bit_or", _SEEN_KEYS, ["mask"]),
    sorted_by=_SEEN_KEYS,
)


def count_new_messages(
    tables: Transaction,
    batch_df: DataFrame,
    group_by: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Count the distinct messages not seen in earlier batches, as a ``messages`` column.

    Returns one row per ``entity``, ``generation``, group and offset block with new messages. Extra
    ``aggregates`` also see redelivered messages, so they must be duplicate-insensitive, like ``min``.

    Offsets are recorded in the same transaction, as bitmasks of 64 offsets each. This keeps a
    view's counts exact no matter how late a message is redelivered.
    """
    masks_df = materialize(
        build_offset_bitmasks(
            batch_df, ["entity", "generation", *group_by], *aggregates
        )
    )
    new_masks_df = masks_df
    if tables.has(_SEEN_POSITIONS):
        in_range_df = tables.scan(_SEEN_POSITIONS).filter(
            build_partition_range_filter(masks_df, "block")
        )
        seen_df = _SEEN_POSITIONS.combine(in_range_df).withColumnRenamed("mask", "seen")
        new_masks_df = (
            masks_df.join(seen_df, list(_SEEN_KEYS), "left")
            .selectExpr("* EXCEPT (mask, seen)", "mask & ~coalesce(seen, 0) AS mask")
            .filter("mask != 0")
        )
    tables.merge(_SEEN_POSITIONS, masks_df)
    return new_masks_df.selectExpr(
        "* EXCEPT (block, mask)", "bit_count(mask) AS messages"
    )
