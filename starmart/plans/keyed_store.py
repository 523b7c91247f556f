"""Whole runs of the keyed store: month by month with partial rewrites, and on to typed Parquet.

The three keyed tables are kept together as items with a table name, a key, the put order of their last
write and the item itself. By its key's hash an item belongs to one part of its table. A month of puts
writes a new version of the parts that hold its keys and leaves all others as they are, so a table consists of
the latest version of each part. A version counts once its write has committed. A month that fails is never
read, and one that is applied again finds its versions and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import jsontext
from starmart.operators import routing
from starmart.operators.joins import broadcast_if_small
from starmart.operators.upsert import last_write_wins
from starmart.plans import keyed
from starmart.schemas import CONFIG_ITEM, EVENT_ITEM, SENSOR_ITEM
from starmart.sources import snapshots
from starmart.sources.export_lines import event_payload
from starmart.streaming.common import committed_attempt, folders_in, write_batch_once

log = logging.getLogger("starmart")

# The version that a store starts with comes before all months.
START = "0000-00"
_LOWEST = -(2**63)
_ITEMS = ["structured", "json", "kv"]
_STORED = (
    f"table_name string, item_key string, seq bigint, structured {SENSOR_ITEM.simpleString()}, "
    f"json {EVENT_ITEM.simpleString()}, kv {CONFIG_ITEM.simpleString()}, "
    "added string, replaced string, n_puts bigint, put_month string"
)


def _part(parts: int) -> Column:
    return F.concat_ws("-", "table_name", F.pmod(F.xxhash64("item_key"), F.lit(parts))).alias("part")


def _write_version(spark: SparkSession, items: DataFrame, root: str, month: str) -> None:
    by_part = items.withColumn("put_month", F.lit(month)).repartition("part")
    write_batch_once(spark, f"{root}/month={month}", lambda path: by_part.write.partitionBy("part").parquet(path))


def _latest_parts(spark: SparkSession, root: str, before: str | None = None) -> dict[str, str]:
    """Part name -> folder of its latest version, of months ``before`` the given one if any."""
    latest = {}
    for month in folders_in(spark, root):
        version = committed_attempt(spark, f"{root}/{month}")
        if version and (before is None or month < f"month={before}"):
            latest |= {folder.removeprefix("part="): f"{version}/{folder}" for folder in folders_in(spark, version)}
    return latest


def start_store(spark: SparkSession, root: str, sensors: DataFrame, parts: int = 8) -> None:
    """Starts a store under ``root`` with the items of the sensor table; the other tables are empty."""
    items = sensors.select(
        F.lit("sensor").alias("table_name"),
        F.col("ID").alias("item_key"),
        "seq",
        F.struct(*[F.col(name) for name in SENSOR_ITEM.names]).alias("structured"),
        F.lit(None).cast(EVENT_ITEM).alias("json"),
        F.lit(None).cast(CONFIG_ITEM).alias("kv"),
        F.lit(START).alias("added"),
        F.lit(None).cast("string").alias("replaced"),
        F.lit(0).cast("bigint").alias("n_puts"),
    )
    _write_version(spark, items.select("*", _part(parts)), root, START)


def write_puts_by_month(envelopes: DataFrame, path: str) -> DataFrame:
    """Writes every accepted put in a folder for each UTC month, so that a month reads its own only.

    Tasks sort their puts by month to write them, so the puts are dealt out in portions of a fixed size.
    """
    puts = routing.routed_items(envelopes).where("reason IS NULL")
    day = F.date_from_unix_date(F.floor(F.unix_micros("put_time") / F.lit(86_400_000_000)).cast("int"))
    puts = puts.select("seq", *_ITEMS, F.date_format(day, "yyyy-MM").alias("put_month"))
    portions = puts.withColumn("portion", F.pmod("seq", F.lit(16))).hint("rebalance", F.col("put_month"), F.col("portion"))
    portions.drop("portion").write.partitionBy("put_month").parquet(path)
    # A put holds one item only, which tells its table and its key.
    tables = [F.when(F.col(item).isNotNull(), F.lit(table)) for table, (item, _, _) in routing.ROUTES.items()]
    keys = [F.col(f"{item}.{key}") for item, key, _ in routing.ROUTES.values()]
    stored = envelopes.sparkSession.read.schema(puts.schema).parquet(path)
    return stored.select(F.coalesce(*tables).alias("table_name"), F.coalesce(*keys).alias("item_key"), *puts.columns)


def apply_month(spark: SparkSession, root: str, month: str, puts: DataFrame, parts: int = 8) -> None:
    """Applies the ``puts`` of ``month`` to the parts of the store that hold their keys.

    A put replaces an item of a lower put order only, so the order of a month's puts does not matter. Retried
    puts count once.
    """
    if committed_attempt(spark, f"{root}/month={month}") is not None:
        return
    latest = _latest_parts(spark, root, before=month)
    # Only a key's last put is stored. So retries are told apart by a hash, and of the items only the last ones move.
    once = routing.distinct_puts(puts.select("table_name", "item_key", "seq", F.xxhash64(*_ITEMS).alias("item")))
    keys = once.groupBy("table_name", "item_key").agg(F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_puts"))
    keys = broadcast_if_small(keys.select("*", _part(parts)), materialize=True)
    touched = [latest[row.part] for row in keys.select("part").distinct().collect() if row.part in latest]
    puts = puts.select("table_name", "item_key", "seq", *_ITEMS, F.lit(True).alias("is_put"))
    puts = puts.join(keys, ["table_name", "item_key"]).where(F.col("seq").eqNullSafe(F.col("last_seq"))).drop("last_seq")
    if touched:
        stored = spark.read.schema(_STORED).parquet(*touched).select("*", _part(parts), F.lit(False).alias("is_put"))
        puts = puts.unionByName(stored.drop("n_puts", "put_month"), allowMissingColumns=True)
    else:
        puts = puts.withColumns({name: F.lit(None).cast("string") for name in ("added", "replaced")})
    order = F.struct(F.coalesce("seq", F.lit(_LOWEST)), ~F.col("is_put"))
    items = puts.groupBy("part", "table_name", "item_key").agg(
        F.max_by(F.struct("seq", *_ITEMS, "is_put"), order).alias("last"),
        F.coalesce(F.max("added"), F.lit(month)).alias("added"),
        F.max("replaced").alias("replaced"),
        F.coalesce(F.max("n_puts"), F.lit(0)).alias("n_puts"),
    )
    replaced = F.when(F.col("last.is_put") & (F.col("added") != month), month).otherwise(F.col("replaced"))
    last = [F.col(f"last.{name}").alias(name) for name in ("seq", *_ITEMS)]
    items = items.select("part", "table_name", "item_key", *last, "added", replaced.alias("replaced"), "n_puts")
    _write_version(spark, items, root, month)


def stored_items(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current items of one table with their put order."""
    paths = [path for part, path in _latest_parts(spark, root).items() if part.startswith(f"{table}-")]
    stored = spark.read.schema(_STORED).parquet(*paths) if paths else spark.createDataFrame([], _STORED)
    return stored.select(f"{routing.ROUTES[table][0]}.*", "seq")


def month_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per table and month with puts: how many, the keys they added and replaced, and all keys after it."""
    found = [committed_attempt(spark, f"{root}/{month}") for month in folders_in(spark, root)]
    reader = spark.read.schema(_STORED).option("recursiveFileLookup", True)
    versions = reader.parquet(*[path for path in found if path])
    months = versions.groupBy("table_name", "put_month").agg(
        F.sum("n_puts").alias("n_puts"),
        F.count_if(F.col("added") == F.col("put_month")).alias("n_added"),
        F.count_if(F.col("replaced") == F.col("put_month")).alias("n_replaced"),
    )
    so_far = Window.partitionBy("table_name").orderBy("put_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("n_items", F.sum("n_added").over(so_far)).where("n_puts > 0")


def apply_puts_by_month(spark: SparkSession, envelopes: DataFrame, sensors: DataFrame, root: str) -> DataFrame:
    """Starts a store with ``sensors``, applies the logged puts month by month, and returns the changes."""
    start_store(spark, f"{root}/tables", sensors)
    puts = write_puts_by_month(envelopes, f"{root}/puts")
    for month in sorted(name.removeprefix("put_month=") for name in folders_in(spark, f"{root}/puts")):
        apply_month(spark, f"{root}/tables", month, puts.where(F.col("put_month") == month))
    return month_changes(spark, f"{root}/tables")


def store_to_parquet(
    spark: SparkSession, envelopes: DataFrame, sensors: DataFrame, root: str, as_of: dt.datetime, prefix: str
) -> DataFrame:
    """Applies the logged puts, exports each keyed table as a snapshot and converts the snapshots to Parquet.

    Rejected items, the tables' new states and one dataset per table are written under ``root``, snapshots
    under ``prefix``. Returns the datasets together, with NULL in the columns of the other tables.
    """
    routed = routing.write_routed(envelopes, f"{root}/routed").where("reason IS NULL")
    datasets = []
    for table, (item, key, _) in routing.ROUTES.items():
        name = routing.SNAPSHOT_TABLE_NAMES[table]
        puts = routed.where(F.col("table_name") == table).select(f"{item}.*", "seq")
        state = last_write_wins(puts, key, sensors if table == "sensor" else None)
        state.write.parquet(f"{root}/state/{name}")
        state = spark.read.schema(state.schema).parquet(f"{root}/state/{name}")
        count, path = snapshots.export_snapshot(state, prefix, name, as_of)
        log.info("%s: %d items exported to %s", table, count, path)
        if path is None:
            continue
        items = snapshots.read_snapshot(spark, path, state.schema)
        columns = [F.lit(table).alias("table_name"), F.col(key).alias("item_key"), *(c for c in items.columns if c != key)]
        if table == "event":
            items = jsontext.with_parsed_column(items, "Data", "parsed")
            columns += event_payload(F.col("Data"), F.col("parsed"))
        items.select(*columns).write.parquet(f"{root}/parquet/{name}")
        datasets.append(spark.read.parquet(f"{root}/parquet/{name}"))
    none = spark.createDataFrame([], DATASET_SCHEMA)
    for dataset in datasets:
        none = none.unionByName(dataset.drop("data_ok"), allowMissingColumns=True)
    return none


DATASET_SCHEMA = (
    "table_name string, item_key string, seq bigint, Timestamp bigint, SensorValue decimal(12,2), Status string, "
    "Data string, user_name string, action string, event_time timestamp, Value string"
)

# The same results in DuckDB SQL, over ``store_envelopes`` and ``sensor_state``.
APPLY_PUTS_BY_MONTH_SQL = f"""
WITH r AS (SELECT DISTINCT r.table_name, r.item_key, r.seq, strftime(timezone('UTC', e.put_time), '%Y-%m') AS put_month
           FROM ({keyed.ROUTE_ENVELOPES_SQL}) r JOIN (SELECT DISTINCT seq, put_time FROM main.store_envelopes) e USING (seq)),
k AS (SELECT table_name, item_key, put_month, count(*) AS n_puts, max(seq) AS top FROM r GROUP BY 1, 2, 3),
s AS (SELECT 'sensor' AS table_name, ID AS item_key, coalesce(seq, -9223372036854775808) AS held FROM sensor_state),
h AS (SELECT k.*, greatest(s.held, max(top) OVER (PARTITION BY table_name, item_key ORDER BY put_month
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS held
      FROM k LEFT JOIN s USING (table_name, item_key)),
m AS (SELECT table_name, put_month, CAST(sum(n_puts) AS BIGINT) AS n_puts, count(*) FILTER (held IS NULL) AS n_added,
             count(*) FILTER (top > held) AS n_replaced FROM h GROUP BY 1, 2)
SELECT *, CAST(sum(n_added) OVER (PARTITION BY table_name ORDER BY put_month)
               + CASE WHEN table_name = 'sensor' THEN (SELECT count(*) FROM sensor_state) ELSE 0 END AS BIGINT) AS n_items
FROM m
"""

STORE_TO_PARQUET_SQL = f"""
SELECT 'sensor' AS table_name, ID AS item_key, seq, Timestamp, SensorValue, Status, NULL::VARCHAR AS Data,
       NULL::VARCHAR AS user_name, NULL::VARCHAR AS action, NULL::TIMESTAMPTZ AS event_time, NULL::VARCHAR AS Value
FROM ({keyed.UPSERT_SENSOR_ITEMS_SQL})
UNION ALL SELECT 'event', e.PK, e.seq, NULL, NULL, NULL, e.Data, p.user_name, p.action, p.event_time, NULL
FROM ({keyed.UPSERT_EVENT_ITEMS_SQL}) e JOIN ({keyed.PARSE_EVENT_PUTS_SQL}) p USING (seq)
UNION ALL SELECT 'config', Key, seq, NULL, NULL, NULL, NULL, NULL, NULL, NULL, Value FROM ({keyed.UPSERT_CONFIG_ITEMS_SQL})
"""
