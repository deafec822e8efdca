"""Shared schemas, constants and terminology for change logs.

A *message* is identified by its log position (partition and offset). A message may be delivered
more than once, so every operator tolerates duplicate rows. A *change* is a message that can be
applied to a table: a delete, or an *upsert* (snapshot read, create or update).
"""

LOG_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, "
    "msg_key string, msg_value binary, msg_time timestamp"
)
LOG_COLUMNS = (
    "msg_offset",
    "msg_partition",
    "topic",
    "msg_key",
    "msg_value",
    "msg_time",
)

# Use small row groups: files split only at row group boundaries, and payloads are costly to parse.
LOG_WRITE_OPTIONS = {"parquet.block.size": str(4 << 20)}

POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Orderings for the changes to a key. The highest value takes precedence and nulls sort lowest.
BROKER_ORDER = ("msg_offset", "msg_partition")
SOURCE_ORDER = ("lsn", *BROKER_ORDER)

# Supported ordering columns and their types.
ORDER_TYPES = {
    "lsn": "bigint",
    "commit_ms": "bigint",
    "msg_offset": "bigint",
    "msg_partition": "int",
}

# Operation codes: snapshot read, create, update and delete.
IS_UPSERT = "op IN ('r', 'c', 'u')"
IS_DELETE = "op = 'd'"

# Offsets are comparable only within a feed, so each feed has a generation number and later
# generations take precedence. A recreated topic continues with a number above LOG_GENERATION.
SEED_GENERATION = 0
SNAPSHOT_GENERATION = 1
LOG_GENERATION = 2
GENERATION_ORDER = ("generation", *BROKER_ORDER)

# Metadata columns added by operators. Table schemas cannot use these names.
RESERVED_COLUMNS = frozenset(
    {
        *LOG_COLUMNS,
        "op",
        "before",
        "after",
        "lsn",
        "tx_id",
        "commit_ms",
        "raw_value",
        "error_type",
        "quarantine_type",
        "is_change",
        "is_deleted",
        "generation",
    }
)
