"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count through that document, divided by the source's target. Merging the
queues by finish time preserves the source proportions in every prefix of the mix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.documents import doc_key_columns, text, words
from wakeline.llm.prefix_sums import with_prefix_sums
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
type Weigher = Callable[[DataFrame], DataFrame]

_DOC_COLUMNS = ("doc_id", "text_hash", "source")


class MixResult(NamedTuple):
    """Mixing results per source, per schedule entry and per input row.

    ``sources`` has ``source_size``, ``weight``, ``target`` and ``last_turn``, the queue sort key of
    the last scheduled entry. ``schedule`` has one row per scheduled occurrence of a document, with
    its ``position``, ``epoch``, ``finish`` time and ``words_before``. ``documents`` has ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken``, the number of words contributed.
    """

    sources: DataFrame
    schedule: DataFrame
    documents: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per scheduled copy, preserving all columns.

        Joins against the per-source table instead of the schedule to avoid shuffling the text.
        """
        packed = docs.select(*doc_key_columns(), "source", F.struct("*").alias("row"))
        with_copies = _with_copy_counts(packed, self.sources, self.seed)
        return with_copies.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )

    def with_positions(
        self, docs: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Return the rows of :meth:`apply` with their schedule position in ``position_col``.

        Duplicate rows share a position, and an existing column with that name is replaced. The
        text is shuffled once, unless the schedule is small enough to broadcast.
        """
        join_key = F.struct(*doc_key_columns(), "source").alias("key")
        packed = docs.select(join_key, F.struct("*").alias("row"))
        positions = self.schedule.select(
            F.struct(*_DOC_COLUMNS).alias("key"), "position"
        )
        output_row = (
            F.col("row").withField(position_col, F.col("position")).alias("row")
        )
        return (
            lookup_join(packed, positions, ["key"], "inner")
            .select(output_row)
            .select("row.*")
        )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weigher:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weigher:
    """Assign weights round-robin to sources in code-point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, {"rank": F.lit(1)}, [F.asc_nulls_last("source")]
        )
        weight = F.lit([float(w) for w in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def fair_mix(
    docs: DataFrame,
    weight_fn: Weigher,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Mix whole documents by ``source``, up to ``budget_share`` of the corpus word count.

    Each document is scheduled at most ``max_epochs`` times, and any shortfall in one source is
    redistributed to the others by weight. Each source ends within about one document of its target.
    The result depends on ``seed`` but not on partitioning, since the seeded order breaks ties in
    finish time.

    Null is treated as a regular source. Sources with no words or no positive weight are excluded.
    Null or empty text is scheduled with size 0. Rows with the same id, source and text are all
    counted and are scheduled together.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1 and budget_share at least 0")
    doc_sizes = docs.select(
        *doc_key_columns(), "source", F.size(words(text())).cast("long").alias("size")
    )
    unique_docs = materialize(
        doc_sizes.groupBy(*_DOC_COLUMNS, "size").agg(F.count("*").alias("rows"))
    )
    total_words = F.col("size") * F.col("rows")
    source_sizes = materialize(
        unique_docs.groupBy("source").agg(F.sum(total_words).alias("source_size"))
    )
    budget = budget_share * (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
    sources = _compute_source_targets(
        materialize(weight_fn(source_sizes)), budget, max_epochs
    )

    candidates = (
        _join_on_source(unique_docs, sources.drop("weight"))
        .filter("target > 0")
        .select(*_DOC_COLUMNS, "target", total_words.alias("words"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
    )
    sort_key = _queue_sort_key(F.col("epoch"), seed)
    schedule = materialize(
        _schedule_within_budget(candidates.withColumn("draw", sort_key.draw), budget)
    )

    last_keys = materialize(
        schedule.groupBy("source").agg(F.max(sort_key).alias("last_turn"))
    )
    sources = materialize(_join_on_source(sources, last_keys))
    documents = _explode_units(_with_copy_counts(unique_docs, sources, seed))
    return MixResult(
        sources, schedule, documents.withColumn("taken", F.expr("copies * size")), seed
    )


def _queue_sort_key(epoch: Column, seed: int) -> Column:
    """Build the struct sort key that orders documents within a source's queue."""
    seeded_hash = F.xxhash64(F.lit(seed), epoch, "doc_id", "text_hash")
    return F.struct(
        epoch.alias("epoch"), seeded_hash.alias("draw"), "doc_id", "text_hash"
    )


def _with_copy_counts(df: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add a ``copies`` column with the number of times each document is scheduled.

    Queues are consumed in order, so a document appears once per epoch before its source's final
    epoch, and once more if its sort key in that epoch is at most ``last_turn``.
    """
    last_key = F.col("last_turn")
    copies = F.zeroifnull(
        last_key.epoch
        + (_queue_sort_key(last_key.epoch, seed) <= last_key).cast("long")
    )
    return (
        _join_on_source(df, sources.drop("weight"))
        .withColumn("copies", copies)
        .drop("last_turn")
    )


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    """Left join a table with one row per ``source``. The struct key makes the join null-safe."""
    join_key = F.struct("source").alias("queue")
    lookup = per_source_df.select("*", join_key).drop("source")
    return lookup_join(df.select("*", join_key), lookup, ["queue"], "left").drop(
        "queue"
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``min(level * weight, capacity)`` words to each source by water-filling.

    Sources are exhausted in order of capacity per unit weight. Assuming that all sources before a
    given one are exhausted yields a lower bound on the level. The bound is exact for one source, so
    the level is the maximum of these bounds.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    active_sources = sources.filter(weight > 0)
    total_weight = active_sources.agg(F.sum(weight)).first()[0] or 0.0
    cumulative = with_prefix_sums(
        active_sources,
        {"dry_supply": capacity, "dry_weight": weight},
        [capacity / weight],
    )
    remaining_weight = F.greatest(total_weight - F.col("dry_weight"), weight)
    level = (
        cumulative.agg(
            F.max((budget - F.col("dry_supply")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = F.when(weight > 0, F.least(capacity, level * weight)).otherwise(0.0)
    return sources.withColumn("target", target)


def _schedule_within_budget(candidates: DataFrame, budget: float) -> DataFrame:
    """Order the entries of all queues by virtual finish time and truncate at the word budget."""
    size = F.col("words")
    queue_order = ["epoch", "draw", "doc_id", "text_hash"]
    queued = with_prefix_sums(
        candidates, {"queued": size}, queue_order, within=["source"]
    )
    with_finish_time = queued.withColumn(
        "finish", (F.col("queued") + size) / F.col("target")
    )
    merged = with_prefix_sums(
        with_finish_time.drop("queued", "target"),
        {"position": F.lit(1), "words_before": size},
        ["finish", "source", *queue_order],
    )
    return merged.filter(F.col("words_before") + size <= budget).drop("draw")


def _explode_units(unique_docs: DataFrame, chunk_size: int = 65_536) -> DataFrame:
    """Repeat each deduplicated row ``rows`` times, exploding in two steps to limit array sizes."""
    chunks = unique_docs.withColumn(
        "_from", F.expr(f"explode(sequence(1L, rows, {chunk_size}))")
    )
    row_index = F.expr(
        f"explode(sequence(_from, least(rows, _from + {chunk_size - 1})))"
    )
    return chunks.withColumn("_row", row_index).drop("rows", "_from", "_row")
