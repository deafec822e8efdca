"""Tests for the CLI and deployment config files. All credentials are dummy values."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    assert_same_table,
    delete,
    deliver,
    make_message,
    make_product,
    rows,
    stock,
    make_upsert,
    make_warehouse,
)
from wakeline import INVENTORY, PRODUCTS, TABLES, WAREHOUSES
from wakeline.cli import main
from wakeline.deployment import VIEWS, ConfigError, Deployment
from wakeline.operators.dead_letters import from_records
from wakeline.plans.registry import jobs
from wakeline.streaming.current_state import StockTotals
from wakeline.streaming.progress import ProgressLog
from wakeline.streaming.replication import backfill_folder

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_run_accepts_job_options_and_saves_result(small, tmp_path):
    instants = ["2025-03-10T12:00", "2025-03-17T14:00+02:00", "2025-03-24T12:00Z"]
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "inventory_as_of",
            small.folder,
            "--save",
            output_path,
            "--instants",
            *instants,
        ]
    )
    assert_same_table(
        small.spark.read.parquet(output_path), small.expected("inventory_as_of")
    )


def test_every_job_is_documented_and_has_help(capsys):
    job_docs = (EXAMPLES_DIR.parent / "docs" / "jobs.md").read_text()
    for name in jobs():
        assert f"`{name}`" in job_docs
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_folder_example_replicates_customized_and_new_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("LAKE", str(tmp_path))
    payloads_by_topic = {
        PRODUCTS.topic: [
            make_upsert(make_product(1, barcode="42")),
            make_upsert(make_product(2, price="-1")),
        ],
        INVENTORY.topic: [
            make_upsert(stock(quantity=n), source={"lsn": n}) for n in (9, 8)
        ],
        "inventory.public.suppliers": [make_upsert({"supplier_id": 5, "name": "Acme"})],
    }
    for topic, payloads in payloads_by_topic.items():
        deliver(
            tmp_path / "landing" / topic,
            *(make_message(*entry) for entry in enumerate(payloads)),
        )

    main(["replicate", str(EXAMPLES_DIR / "folders.toml")])

    products, inventory, suppliers = Deployment.load(
        EXAMPLES_DIR / "folders.toml"
    ).replications(spark)
    assert rows(products.replica.read(), "product_id", "barcode") == [(1, "42")]
    assert rows(inventory.replica.read(), "quantity") == [(9,)]
    assert rows(suppliers.replica.read()) == [(5, "Acme", None)]
    dead_letters_df = from_records(
        products.rejects.read(spark, PRODUCTS.dead_letter_topic)
    )
    assert rows(dead_letters_df, "error_type") == [("NEGATIVE_PRICE",)]
    assert ProgressLog(spark, f"{tmp_path}/progress").read().count() == 3
    assert rows(
        StockTotals(spark, f"{tmp_path}/views/stock_totals").read(), "stock_rows"
    ) == [(1,)]


def test_deployment_resumes_after_backfill_and_handles_recreated_topic(spark, tmp_path):
    def write_update(root, offset, quantity):
        update = make_message(offset, make_upsert(stock(quantity=quantity)))
        deliver(tmp_path / root / INVENTORY.topic, update)
        return {"kind": "folder", "root": f"{tmp_path}/{root}"}

    deployment = Deployment(
        source=write_update("old", 500, 1),
        target={"kind": "folder", "root": f"{tmp_path}/replicas"},
        rejects={"kind": "folder", "root": f"{tmp_path}/topics"},
        checkpoints=f"{tmp_path}/checkpoints",
        tables={INVENTORY.name: {}},
        progress=f"{tmp_path}/progress",
    )
    (job,) = deployment.replications(spark)
    backfill_folder(spark, job)
    write_update("old", 501, 2)
    deployment.run(spark)
    assert rows(job.replica.read(), "quantity") == [(2,)]
    assert rows(ProgressLog(spark, deployment.progress).read(), "input_rows") == [(1,)]

    replace(
        deployment, source=write_update("new", 0, 3), generations={INVENTORY.name: 3}
    ).run(spark)
    assert rows(job.replica.read(), "quantity") == [(3,)]


def make_folder_deployment(root, tables, views):
    return Deployment(
        source={"kind": "folder", "root": f"{root}/landing"},
        target={"kind": "folder", "root": f"{root}/replicas"},
        rejects={"kind": "folder", "root": f"{root}/topics"},
        checkpoints=f"{root}/checkpoints",
        tables=tables,
        views={name: f"{root}/views/{name}" for name in views},
    )


def test_views_respect_table_topic_rule_and_order_overrides(spark, tmp_path):
    tables = {
        PRODUCTS.name: {
            "added_fields": [{"name": "code", "type": "string", "max_length": 3}]
        },
        INVENTORY.name: {
            "topic": "stock",
            "order": ["lsn", "msg_offset", "msg_partition"],
            "added_fields": [{"name": "code", "type": "int"}],
            "extra_rules": [{"label": "TOO_MANY", "broken_when": "quantity > 100"}],
        },
    }
    foreign_keys = {"product_id": 7, "warehouse_id": 8}
    payloads_by_topic = {
        PRODUCTS.topic: [
            make_upsert(make_product(7, name=code, code=code), source={"lsn": lsn})
            for code, lsn in (("old", 9), ("new", 1), ("too long", 10))
        ],
        WAREHOUSES.topic: [make_upsert(make_warehouse(8))],
        "stock": [
            make_upsert(stock(quantity=n, **foreign_keys), source={"lsn": n})
            for n in (9, 8, 500)
        ],
    }
    for topic, payloads in payloads_by_topic.items():
        deliver(
            tmp_path / "landing" / topic,
            *(make_message(*entry) for entry in enumerate(payloads)),
        )
    deployment = make_folder_deployment(
        tmp_path, tables, VIEWS.keys() - {"inventory_history", "stockouts"}
    )
    deployment.run(spark)

    def read_view(name, *columns):
        return rows(deployment.view(spark, name).read(), *columns)

    products_df, inventory_df = (
        job.replica.read() for job in deployment.replications(spark)
    )
    assert (
        read_view("stock_totals", "units") == rows(inventory_df, "quantity") == [(9,)]
    )
    assert read_view("enriched_inventory", "quantity") == [(9,)]
    assert (
        read_view("enriched_inventory", "product_name")
        == rows(products_df, "name")
        == [("new",)]
    )
    assert read_view("reject_rates", "max(rejected)") == [(1,)]
    assert read_view("update_bursts", "max_quantity") == [(9,)]
    assert read_view("deduplicated_inventory", "quantity") == [(8,), (9,)]
    assert read_view("archive", "count(*)") == [(7,)]


@pytest.mark.parametrize(
    ("name", "table", "complaint"),
    [
        ("stockouts", {"order": ["lsn"]}, "order of offsets"),
        (
            "stock_totals",
            {"fields": [{"name": "id", "type": "int"}], "unique": []},
            "built-in",
        ),
    ],
)
def test_view_with_incompatible_table_raises_config_error(
    spark, tmp_path, name, table, complaint
):
    with pytest.raises(ConfigError, match=f"views.{name}: .*{complaint}"):
        make_folder_deployment(tmp_path, {INVENTORY.name: table}, [name]).run(spark)


def test_kafka_example_reads_secrets_from_env_and_hides_them_in_repr(monkeypatch):
    monkeypatch.setenv("REPLICA_USER", "someone")
    monkeypatch.setenv("REPLICA_PASSWORD", "made-up")
    deployment = Deployment.load(EXAMPLES_DIR / "kafka_to_postgres.toml")
    assert deployment.specs() == list(TABLES)
    assert deployment.target["properties"]["password"] == "made-up"
    assert "made-up" not in repr(deployment)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("${LAKE}/progress", "${UNSET_FOLDER}", "UNSET_FOLDER is not set"),
        ('kind = "folder"', 'kind = "tape"', "kind must be"),
        ("max_files_per_batch", "max_files", "max_files"),
        ('"decimal(12,2)"', '"money"', "unsupported type"),
        ("stock_totals =", "totals =", "no such view"),
        ("[source]", "[source", "line"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_invalid_config_exits_with_error_message(
    tmp_path, monkeypatch, capsys, old, new, complaint
):
    monkeypatch.setenv("LAKE", str(tmp_path))
    config_path = tmp_path / "service.toml"
    config_path.write_text(
        (EXAMPLES_DIR / "folders.toml").read_text().replace(old, new)
    )
    with pytest.raises(SystemExit):
        main(["replicate", str(config_path)])
    assert complaint in capsys.readouterr().err
