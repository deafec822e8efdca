"""Stock accounting and planning jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import INVENTORY, PRODUCTS, TABLES, WAREHOUSES
from wakeline.models.categories import CategoryModel, normalize_label
from wakeline.models.demand import forecast_issues
from wakeline.operators import stock
from wakeline.sources.dataset import Dataset
from wakeline.streaming.current_state import EnrichedInventory, StockTotals
from wakeline.streaming.timelines import Stockouts
from wakeline.workspace import materialize, resolve_output_folder


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert absolute inventory quantities into a ledger of signed movements.

    Returns one row per change and affected stock location, with the ``delta`` and its ``kind``:
    snapshot, receipt, issue, transfer or removal.
    """
    return stock.build_movement_ledger(Dataset(spark, data_dir).changes(INVENTORY))


def daily_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's daily inflow, outflow and closing stock.

    Returns one row per warehouse and ``stock_date``, including days with no movements. ``closing``
    is the previous day's balance plus ``received``, minus ``issued``, plus ``other_delta``.
    """
    return stock.compute_daily_stock(stock_movements(spark, data_dir))


def issues_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each stock issue at the product's price as of the issue time.

    The current price would misstate past sales. Returns one row per issue with its ``units``,
    ``price`` and ``amount``; the last two are null if the product was unknown, deleted or unpriced.
    """
    product_changes = Dataset(spark, data_dir).changes(PRODUCTS)
    return stock.price_stock_issues(stock_movements(spark, data_dir), product_changes)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the current stock by warehouse and category, with subtotals.

    ``grain`` distinguishes category rows, warehouse subtotals and the grand total. Stock without a
    product or price adds no value and is counted in ``unpriced_rows``.
    """
    data = Dataset(spark, data_dir)
    inventory = materialize(data.current(INVENTORY))
    return stock.compute_valuation(
        inventory, data.current(PRODUCTS), data.current(WAREHOUSES)
    )


def stream_stock_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain stock totals per product from the inventory stream.

    Saves consumers from aggregating the full inventory. Returns one row per product with its
    ``stock_rows``, ``units`` and ``empty_rows``.
    """
    data = Dataset(spark, data_dir)
    view = StockTotals(spark, resolve_output_folder(spark, out_dir, "stock-totals"))
    view.seed(data.replica(INVENTORY))
    return view.catch_up(data.stream)


def stream_stockouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track stockout periods for each inventory row from the change stream.

    Returns one row per sequence of consecutive upserts with quantity 0, with its start, end and
    ``outcome``: restocked, deleted or open.
    """
    view = Stockouts(spark, resolve_output_folder(spark, out_dir, "stockouts"))
    return view.catch_up(Dataset(spark, data_dir).stream).drop("generation")


def stream_enriched_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the inventory joined with products and warehouses from all three streams.

    Parent changes propagate to all child rows, and a row that arrives before its parent is enriched
    later. Returns one row per inventory id, with ``has_product`` and ``has_warehouse``.
    """
    data = Dataset(spark, data_dir)
    view = EnrichedInventory(spark, resolve_output_folder(spark, out_dir, "enriched"))
    view.seed({spec: data.replica(spec) for spec in TABLES})
    return view.catch_up(data.stream)


def forecast_warehouse_issues(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2025, 3, 3),
    forecast_from: date = date(2025, 3, 24),
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast each warehouse's daily outflow, alongside actuals and a day-of-week baseline.

    For staffing and replenishment planning. Trains on the days before ``forecast_from`` and returns
    one row per warehouse and day in the forecast horizon.
    """
    daily_movements = stock.aggregate_daily_movements(stock_movements(spark, data_dir))
    return forecast_issues(daily_movements, train_from, forecast_from, horizon_days)


def infer_missing_categories(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict missing product categories from product names.

    Labelled products whose id is a multiple of ``hold_out_every`` are held out of training and
    also scored, so the result can be used to evaluate prediction accuracy.
    """
    products = Dataset(spark, data_dir).replica(PRODUCTS).filter("name IS NOT NULL")
    input_df = products.select(
        "product_id", "name", normalize_label("category").alias("label")
    )
    is_training_row = f"label IS NOT NULL AND product_id % {hold_out_every:d} != 0"
    model = CategoryModel.fit(input_df.filter(is_training_row))
    return model.predict(
        input_df.filter(f"NOT ({is_training_row})"), "product_id"
    ).drop("name")
