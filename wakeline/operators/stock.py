"""Stock accounting based on inventory change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.instants import to_utc_date
from wakeline.functions.numbers import total
from wakeline.messages import BROKER_ORDER, IS_DELETE, IS_UPSERT, POSITION_COLUMNS
from wakeline.operators.changes import union_all
from wakeline.operators.ordered import max_before, previous, scan
from wakeline.operators.skew import skew_join
from wakeline.workspace import materialize

NO_CATEGORY = "(none)"


def build_movement_ledger(changes: DataFrame) -> DataFrame:
    """Build a ledger with one signed ``delta`` per change and affected location.

    A location is a product and warehouse pair. When a row changes location, its stock is subtracted
    from the old location and added to the new one. A delete subtracts it from the last known
    location. The deltas of each inventory row therefore sum to its quantity.
    """
    states = changes.selectExpr(
        *POSITION_COLUMNS,
        "inventory_id",
        "msg_time",
        "op",
        f"IF({IS_UPSERT}, struct(product_id, warehouse_id), NULL) AS place",
        f"IF({IS_UPSERT}, quantity, 0L) AS held",
    ).distinct()
    entries_sql = """array(
        struct(place AS site, held - IF(place <=> prior.place, prior.held, 0) AS delta),
        struct(prior.place AS site, IF(place <=> prior.place, 0, -prior.held) AS delta)
    )"""
    kind_sql = f"""CASE
        WHEN {IS_DELETE} THEN 'removal'
        WHEN op = 'r' THEN 'snapshot'
        WHEN place != prior.place THEN 'transfer'
        WHEN delta > 0 THEN 'receipt'
        ELSE 'issue'
    END"""
    return (
        scan(
            states,
            ["inventory_id"],
            BROKER_ORDER,
            prior=previous("struct(place, held)"),
        )
        .selectExpr("*", f"inline({entries_sql})")
        .filter("delta != 0")
        .selectExpr(
            *POSITION_COLUMNS,
            "site.*",
            "inventory_id",
            "msg_time",
            "delta",
            f"{kind_sql} AS kind",
        )
    )


def aggregate_daily_movements(ledger: DataFrame) -> DataFrame:
    """Sum stock movements by warehouse and UTC date, omitting dates with no movements."""
    return ledger.groupBy(
        "warehouse_id", to_utc_date("msg_time").alias("stock_date")
    ).agg(
        F.expr("sum(IF(kind = 'receipt', delta, 0)) AS received"),
        F.expr("sum(IF(kind = 'issue', -delta, 0)) AS issued"),
        F.expr("sum(IF(kind IN ('receipt', 'issue'), 0, delta)) AS other_delta"),
    )


def compute_daily_stock(ledger: DataFrame) -> DataFrame:
    """Return :func:`aggregate_daily_movements` with a forward-filled ``closing`` balance.

    Starting from its first movement, each warehouse has a row for every date on which any warehouse
    moved stock.
    """
    daily_movements = materialize(aggregate_daily_movements(ledger))
    movement_dates = daily_movements.agg(F.collect_set("stock_date")).scalar()
    date_spine = (
        daily_movements.groupBy("warehouse_id")
        .agg(F.min("stock_date").alias("opened"))
        .withColumn("stock_date", F.explode(movement_dates))
        .filter("stock_date >= opened")
        .drop("opened")
    )
    # Each window partition has one row per day, regardless of the warehouse's movement volume.
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("stock_date")
    return (
        date_spine.join(daily_movements, ["warehouse_id", "stock_date"], "left")
        .fillna(0, ["received", "issued", "other_delta"])
        .withColumn(
            "closing",
            F.expr("sum(received - issued + other_delta)").over(cumulative_window),
        )
    )


def price_stock_issues(ledger: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Price each stock issue using the latest product change as of the issue's message time.

    The as-of join unions issues and product changes into one timeline per product, which avoids
    joining each issue to every change of its product.
    """
    issues = ledger.filter("kind = 'issue'").selectExpr(
        *POSITION_COLUMNS,
        "product_id",
        "warehouse_id",
        "msg_time",
        "-delta AS units",
        "true AS is_issue",
    )
    product_versions = product_changes.selectExpr(
        *POSITION_COLUMNS,
        "product_id",
        "msg_time",
        "false AS is_issue",
        f"struct({', '.join(BROKER_ORDER)}, {IS_UPSERT} AS is_listed, price) AS listing",
    )
    # Product changes sort first on ties, so they apply to issues with the same timestamp.
    sort_columns = ["msg_time", "is_issue", *BROKER_ORDER]
    timeline = union_all([issues, product_versions.distinct()])
    return (
        scan(timeline, ["product_id"], sort_columns, in_force=max_before("listing"))
        .filter("is_issue")
        .selectExpr(
            "* EXCEPT (is_issue, listing, in_force)",
            "in_force.is_listed <=> true AS product_known",
            "IF(in_force.is_listed, in_force.price, NULL) AS price",
        )
        .selectExpr("*", "CAST(units * price AS decimal(38,2)) AS amount")
    )


def compute_valuation(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute inventory value by warehouse and category, with subtotals and a grand total.

    All rows are counted. Those without a matching product or price are reported as ``unpriced_rows``.
    """
    stock = inventory.select("inventory_id", "product_id", "warehouse_id", "quantity")
    prices = products.select("product_id", "category", "price")
    priced = skew_join(stock, prices, ["product_id"], "left").fillna(
        NO_CATEGORY, "category"
    )
    # Add an all-null row so that an empty inventory still gets a grand total. It affects no measure.
    padded = union_all([priced, inventory.sparkSession.range(0, 1, 1, 1).select()])
    totals = padded.rollup("warehouse_id", "category").agg(
        F.expr(
            "decode(grouping_id(), 0, 'category', 1, 'warehouse', 'total') AS grain"
        ),
        F.expr("count(inventory_id) AS stock_rows"),
        total("quantity").alias("units"),
        F.expr("count(inventory_id) - count(price) AS unpriced_rows"),
        total(F.expr("quantity * price")).cast("decimal(38,2)").alias("stock_value"),
    )
    warehouse_names = warehouses.selectExpr("warehouse_id", "name AS warehouse_name")
    dimension_columns = ("grain", "warehouse_id", "category", "warehouse_name")
    return (
        totals.filter("stock_rows > 0 OR grain = 'total'")
        .join(warehouse_names, "warehouse_id", "left")
        .select(
            *dimension_columns, "stock_rows", "units", "unpriced_rows", "stock_value"
        )
    )
