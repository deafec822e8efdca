"""Configure the replication service from a TOML file. See ``examples/`` for annotated configs.

Apart from ``kind``, each section's keys are constructor arguments for the class it configures.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.catalog import TABLES_BY_NAME
from wakeline.jdbc import Database
from wakeline.messages import LOG_GENERATION, SNAPSHOT_GENERATION
from wakeline.sinks.database import DatabaseReplica
from wakeline.sinks.replica import ParquetReplica, Replica
from wakeline.sinks.topics import FolderTopics, KafkaTopics
from wakeline.sources.streams import FolderSource, KafkaSource, MessageSource
from wakeline.spec import Field, Rule, TableSpec
from wakeline.streaming.archive import DeduplicatedFeed, LogArchive
from wakeline.streaming.current_state import EnrichedInventory, StockTotals
from wakeline.streaming.progress import ProgressLog
from wakeline.streaming.replication import Replication, bootstrap, take_snapshot
from wakeline.streaming.runner import Generations, supervise_queries
from wakeline.streaming.timelines import InventoryHistory, Stockouts
from wakeline.streaming.traffic import ParentChildArrivals, RejectRates, UpdateBursts
from wakeline.streaming.view import StreamingView

type Section = Mapping[str, Any]
type View = StreamingView | LogArchive | DeduplicatedFeed

# Views the service can maintain alongside the replicas, built from the built-in tables' streams.
VIEWS = {
    "archive": LogArchive,
    "deduplicated_inventory": DeduplicatedFeed,
    "enriched_inventory": EnrichedInventory,
    "inventory_history": InventoryHistory,
    "parent_child_arrivals": ParentChildArrivals,
    "reject_rates": RejectRates,
    "stock_totals": StockTotals,
    "stockouts": Stockouts,
    "update_bursts": UpdateBursts,
}
_TRAFFIC_VIEWS = (ParentChildArrivals, RejectRates, UpdateBursts)


class ConfigError(ValueError):
    """Raised when a deployment configuration is incomplete or inconsistent."""


@dataclass(frozen=True, repr=False)
class Deployment:
    """Configuration of the tables to replicate, their source and their target.

    Attributes:
        source: Message source: ``kafka``, or a ``folder`` with one subdirectory per topic.
        target: Replica storage: a ``database``, or a ``folder`` with one subdirectory per table.
        rejects: Sink for dead letters and quarantined messages: ``kafka`` or a ``folder``.
        checkpoints: Shared directory containing a separate checkpoint for each table.
        tables: Full spec, or overrides to the built-in spec, by table name.
        generations: Generation number for each table whose topic was recreated. Must be greater
            than the last one used.
        snapshot: Source database for a one-time initial load before streaming starts.
        every: Trigger interval. If unset, the service processes available input and exits.
        progress: Output directory for per-batch progress reports.
        views: Output directory for each view to maintain, keyed by its name in ``VIEWS``.
    """

    source: Section
    target: Section
    rejects: Section
    checkpoints: str
    tables: Mapping[str, Section] = field(
        default_factory=lambda: dict.fromkeys(TABLES_BY_NAME, {})
    )
    generations: Mapping[str, int] = field(default_factory=dict)
    snapshot: Section | None = None
    every: str | None = None
    progress: str | None = None
    views: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := self.generations.keys() - self.tables.keys():
            raise ConfigError(
                f"generations: no such table: {', '.join(sorted(unknown))}"
            )
        if unknown := self.views.keys() - VIEWS.keys():
            raise ConfigError(f"views: no such view: {', '.join(sorted(unknown))}")

    @classmethod
    def load(cls, path: str | Path) -> Deployment:
        """Load a TOML config, expanding ``${NAME}`` environment variables in string values."""
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"{path}: {error}") from error
        return _build_component(str(path), cls, _expand_env_vars(settings))

    def run(self, spark: SparkSession) -> None:
        """Run the streaming queries for all tables and views, stopping them all if one fails."""
        replications = self.replications(spark)
        views = [self.view(spark, name) for name in self.views]
        if self.snapshot:
            self._load_snapshot(spark, replications, views)

        def open_stream(spec: TableSpec) -> DataFrame:
            return self._source(spec, {}).stream(spark)

        def start_queries() -> Iterator[StreamingQuery]:
            for job in replications:
                yield job.start(spark, self.every)
            for view in views:
                yield view.start(open_stream, self.every, Generations(self.generations))

        supervise_queries(start_queries())

    def specs(self) -> list[TableSpec]:
        return [
            _build_component(
                f"tables.{name}", partial(_build_table_spec, name), section
            )
            for name, section in self.tables.items()
        ]

    def replications(self, spark: SparkSession) -> list[Replication]:
        return [self._replication(spark, spec) for spec in self.specs()]

    def view(self, spark: SparkSession, name: str) -> View:
        """Build the named view using the same table specs as the replicas."""
        specs = TABLES_BY_NAME | {spec.name: spec for spec in self.specs()}
        view_cls = VIEWS[name]
        if view_cls is DeduplicatedFeed:
            view_kwargs = {"spec": specs[view_cls.spec.name]}
        else:
            view_kwargs = {
                "follows": tuple(specs[spec.name] for spec in view_cls.follows)
            }
        return _build_component(
            f"views.{name}", partial(view_cls, spark, self.views[name]), view_kwargs
        )

    def _load_snapshot(
        self,
        spark: SparkSession,
        replications: Sequence[Replication],
        views: Sequence[View],
    ) -> None:
        """Load the same snapshot into the replicas and all views except the traffic views."""
        source_db = _build_component(
            "snapshot", partial(Database, spark), self.snapshot
        )

        def get_snapshot_dir(spec: TableSpec) -> str:
            return f"{self.checkpoints}/{spec.name}/snapshot"

        def open_stream(spec: TableSpec) -> DataFrame:
            return take_snapshot(
                spark, spec, source_db.read, get_snapshot_dir(spec)
            ).stream(spark)

        for job in replications:
            bootstrap(spark, job, source_db.read, get_snapshot_dir(job.spec))
        generations = Generations(dict.fromkeys(TABLES_BY_NAME, SNAPSHOT_GENERATION))
        non_traffic_views = (
            view for view in views if not isinstance(view, _TRAFFIC_VIEWS)
        )
        supervise_queries(
            view.start(open_stream, generations=generations)
            for view in non_traffic_views
        )

    def _replication(self, spark: SparkSession, spec: TableSpec) -> Replication:
        replica = self._replica(spark, spec)
        generation = self.generations.get(spec.name, LOG_GENERATION)
        # Offsets from a backfill or an old checkpoint are not valid for a recreated topic.
        can_resume = (
            isinstance(replica, ParquetReplica) and generation == LOG_GENERATION
        )
        return Replication(
            spec=spec,
            source=self._source(spec, replica.next_offsets() if can_resume else {}),
            replica=replica,
            rejects=_build_component_by_kind(
                "rejects", self.rejects, kafka=KafkaTopics, folder=FolderTopics
            ),
            checkpoint=f"{self.checkpoints}/{spec.name}/generation-{generation}",
            generation=generation,
            on_batch=(
                ProgressLog(spark, self.progress).record if self.progress else None
            ),
        )

    def _replica(self, spark: SparkSession, spec: TableSpec) -> Replica:
        return _build_component_by_kind(
            "target",
            self.target,
            database=lambda **settings: DatabaseReplica(
                Database(spark, **settings), spec
            ),
            folder=lambda root: ParquetReplica(spark, f"{root}/{spec.name}", spec),
        )

    def _source(
        self, spec: TableSpec, start_offsets: Mapping[int, int]
    ) -> MessageSource:
        def build_kafka_source(**settings: Any) -> KafkaSource:
            return KafkaSource(
                topic=spec.topic, start_offsets=start_offsets, **settings
            )

        def build_folder_source(root: str, **settings: Any) -> FolderSource:
            return FolderSource(f"{root}/{spec.topic}", **settings)

        return _build_component_by_kind(
            "source", self.source, kafka=build_kafka_source, folder=build_folder_source
        )


def _build_table_spec(
    name: str, added_fields: tuple[Section, ...] = (), **settings: Any
) -> TableSpec:
    converters = {
        "fields": lambda column: Field(**column),
        "extra_rules": lambda rule: Rule(**rule),
        "unique": tuple,
        "order": str,
    }
    for key in settings.keys() & converters.keys():
        settings[key] = tuple(map(converters[key], settings[key]))
    built_in_spec = TABLES_BY_NAME.get(name)
    spec = (
        replace(built_in_spec, **settings)
        if built_in_spec
        else TableSpec(name, **settings)
    )
    return spec.with_fields(*(Field(**column) for column in added_fields))


def _build_component_by_kind[T](
    name: str, section: Section, **factories: Callable[..., T]
) -> T:
    settings = dict(section)
    kind = settings.pop("kind", None)
    if kind not in factories:
        raise ConfigError(f"{name}: kind must be {' or '.join(factories)}")
    return _build_component(name, factories[kind], settings)


def _build_component[T](name: str, factory: Callable[..., T], settings: Section) -> T:
    try:
        return factory(**settings)
    except (TypeError, ValueError) as error:
        raise ConfigError(f"{name}: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    def resolve_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise ConfigError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        if isinstance(value, str)
        else value
    )
