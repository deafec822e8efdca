"""Table specs for the inventory database."""

from wakeline.spec import Field, TableSpec

PRODUCTS = TableSpec(
    name="products",
    topic="inventory.public.products",
    dead_letter_topic="inventory.products.dlq",
    fields=(
        Field("product_id", "bigint"),
        Field("name", "string", max_length=200),
        Field("category", "string", max_length=100),
        Field("price", "decimal(10,2)"),
        Field("is_active", "boolean"),
        Field("updated_at", "timestamp"),
    ),
)

WAREHOUSES = TableSpec(
    name="warehouses",
    topic="inventory.public.warehouses",
    dead_letter_topic="inventory.warehouses.dlq",
    fields=(
        Field("warehouse_id", "bigint"),
        Field("name", "string", max_length=150),
        Field("location", "string", max_length=200),
        Field("is_active", "boolean"),
        Field("updated_at", "timestamp"),
    ),
)

INVENTORY = TableSpec(
    name="inventory",
    topic="inventory.public.inventory",
    dead_letter_topic="inventory.inventory.dlq",
    fields=(
        Field("inventory_id", "bigint"),
        Field("product_id", "bigint", required=True, parent="products"),
        Field("warehouse_id", "bigint", required=True, parent="warehouses"),
        Field("quantity", "int", required=True, non_negative=True),
        Field("updated_at", "timestamp", required=True),
    ),
    unique=(("product_id", "warehouse_id"),),
)

PARENT_TABLES = (PRODUCTS, WAREHOUSES)
TABLES = (*PARENT_TABLES, INVENTORY)
TABLES_BY_NAME = {spec.name: spec for spec in TABLES}
