"""Routing producer envelopes to the three keyed tables.

Each put-log row carries one sensor reading, one user event and one config entry; the run's target
says which of them are written (``all`` writes all three).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# table name -> (envelope struct column, key field, targets that route it)
ROUTES = {
    "sensor": ("structured", "ID", ("all", "structured")),
    "event": ("json", "PK", ("all", "json")),
    "config": ("kv", "Key", ("all", "kv")),
}

# Keyed table name -> the name its JSON Lines snapshots carry.
SNAPSHOT_TABLE_NAMES = {"sensor": "sensor_readings", "event": "user_events", "config": "app_config"}


def _routed_item(table: str) -> Column:
    struct_col, key_field, targets = ROUTES[table]
    item = F.col(struct_col)
    key = item.getField(key_field)
    reason = (
        F.when(item.isNull(), F.lit("missing_item"))
        .when(key.isNull() | (key == ""), F.lit("missing_key"))
    )
    return F.when(
        F.col("target").isin(*targets),
        F.struct(F.lit(table).alias("table_name"), key.alias("item_key"), reason.alias("reason")),
    )


def routed_items(envelopes: DataFrame) -> DataFrame:
    """One row per routed item: table_name, item_key, reason (NULL when accepted), seq, put_time and
    the three item structs (only the routed one is kept, the others are NULL)."""
    items = F.filter(
        F.array(*[_routed_item(t) for t in ROUTES]),
        lambda x: x.isNotNull(),
    )
    exploded = envelopes.select("seq", "run_id", "put_time", "structured", "json", "kv", F.explode(items).alias("r"))
    name = F.col("r.table_name")
    return exploded.select(
        name.alias("table_name"),
        F.col("r.item_key").alias("item_key"),
        F.col("r.reason").alias("reason"),
        "seq",
        "run_id",
        "put_time",
        F.when(name == "sensor", F.col("structured")).alias("structured"),
        F.when(name == "event", F.col("json")).alias("json"),
        F.when(name == "config", F.col("kv")).alias("kv"),
    )


def accepted_items(envelopes: DataFrame, table: str) -> DataFrame:
    """Accepted puts of one table: its struct non-NULL and its key non-NULL and not empty.

    Repeated (retried) rows stay; see ``distinct_puts``.
    """
    struct_col, key_field, targets = ROUTES[table]
    item = F.col(struct_col)
    key = item.getField(key_field)
    return envelopes.where(
        F.col("target").isin(*targets) & item.isNotNull() & key.isNotNull() & (key != "")
    )


def distinct_puts(puts: DataFrame) -> DataFrame:
    """Each put once. Rows with the same seq are copies of one retried put, so a distinct over the
    projected put (seq, put_time and one table's fields) keeps one per seq; it plans as a hash
    aggregation that drops copies map-side (no sort), so a put retried many times never reaches one
    task in bulk, and only that table's columns are read."""
    return puts.distinct()


def sensor_puts(envelopes: DataFrame) -> DataFrame:
    """Accepted sensor puts, each seq once: seq, put_time and the item's fields."""
    return distinct_puts(accepted_items(envelopes, "sensor").select("seq", "put_time", "structured.*"))


def event_puts(envelopes: DataFrame) -> DataFrame:
    """Accepted event puts, each seq once: seq, put_time, PK and Data."""
    return distinct_puts(accepted_items(envelopes, "event").select("seq", "put_time", "json.*"))


def config_puts(envelopes: DataFrame) -> DataFrame:
    """Accepted config puts, each seq once: seq, put_time, Key and Value."""
    return distinct_puts(accepted_items(envelopes, "config").select("seq", "put_time", "kv.*"))


def write_routed(envelopes: DataFrame, target: str) -> DataFrame:
    """Write every routed item once, under ``outcome=accepted|rejected/table_name=...`` folders.

    Each table's puts (with seq) and its quarantined rejects (with a reason) are written on their own, from
    that table's columns only. So rows go from the log to their folder one by one, and no task has to sort its
    share of the log by folder. Returns what was written, read back.
    """
    for table, (item, _, targets) in ROUTES.items():
        routed = envelopes.where(F.col("target").isin(*targets)).withColumn("r", _routed_item(table))
        routed = routed.select("r.item_key", "r.reason", "seq", "run_id", "put_time", item)
        for outcome, kept in (("accepted", F.col("reason").isNull()), ("rejected", F.col("reason").isNotNull())):
            folder = f"{target}/outcome={outcome}/table_name={table}"
            routed.where(kept).write.mode("errorifexists").parquet(folder)
    schema = routed_items(envelopes).withColumn("outcome", F.lit("")).schema
    return envelopes.sparkSession.read.schema(schema).parquet(target)
