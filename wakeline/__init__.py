"""Change data capture on Spark: build and maintain validated tables from change logs."""

from wakeline.catalog import INVENTORY, PRODUCTS, TABLES, WAREHOUSES
from wakeline.spec import Field, Rule, TableSpec

__all__ = [
    "INVENTORY",
    "PRODUCTS",
    "TABLES",
    "WAREHOUSES",
    "Field",
    "Rule",
    "TableSpec",
]
