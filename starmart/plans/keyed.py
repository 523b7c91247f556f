"""Jobs on the keyed-item store: puts, upserts, change sets and put-log statistics.

Puts come from the producer log (``store_envelopes``): each row is one record of a producer run, and
its target decides which of its sensor, event and config items are put. Keys restart at every run,
so the put order ``seq`` — not a reading time — decides which write wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import jsontext
from starmart.operators import routing
from starmart.operators.overlaps import count_overlaps
from starmart.operators.sequence import count_in_key, previous_in_key
from starmart.operators.upsert import last_write_wins
from starmart.sources.export_lines import event_payload

SENSOR_COLUMNS = ["ID", "Timestamp", "SensorValue", "Status", "seq"]
_LOWEST = -(2**63)


def upsert_sensors(envelopes: DataFrame, current: DataFrame) -> DataFrame:
    """The sensor table after all logged sensor puts: one row per ID, the highest seq winning."""
    puts = routing.accepted_items(envelopes, "sensor").select("structured.*", "seq").select(*SENSOR_COLUMNS)
    return last_write_wins(puts, "ID", current.select(*SENSOR_COLUMNS))


def upsert_events(envelopes: DataFrame) -> DataFrame:
    """The event table built from logged event puts: PK, Data (text) and seq of the winner."""
    return last_write_wins(routing.accepted_items(envelopes, "event").select("json.*", "seq"), "PK")


def upsert_configs(envelopes: DataFrame) -> DataFrame:
    """The config table built from logged config puts: Key, Value (as given) and seq of the winner."""
    return last_write_wins(routing.accepted_items(envelopes, "config").select("kv.*", "seq"), "Key")


def sensor_state_changes(envelopes: DataFrame, current: DataFrame) -> DataFrame:
    """Per ID in the stored table or the upsert result: inserted, updated or unchanged.

    Every stored item takes part in the upsert, so each stored ID is also in the result.
    """
    new = upsert_sensors(envelopes, current)
    old = current.select(*[F.col(c).alias(f"old_{c}") for c in SENSOR_COLUMNS])
    joined = new.join(old, new["ID"] == old["old_ID"], "full_outer")
    differs = ~(
        F.col("Timestamp").eqNullSafe(F.col("old_Timestamp"))
        & F.col("SensorValue").eqNullSafe(F.col("old_SensorValue"))
        & F.col("Status").eqNullSafe(F.col("old_Status"))
        & F.col("seq").eqNullSafe(F.col("old_seq"))
    )
    change = (
        F.when(F.col("old_ID").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        F.coalesce(F.col("ID"), F.col("old_ID")).alias("ID"),
        change.alias("change"),
        F.col("old_seq").alias("old_seq"),
        F.col("seq").alias("new_seq"),
    )


def late_puts(envelopes: DataFrame, current: DataFrame) -> DataFrame:
    """Sensor puts whose reading time is older than that of the item they overwrite.

    The overwritten item (predecessor) is the one with the same ID and the next lower seq among the
    stored items and the accepted puts; a stored item without seq ranks lowest.
    """
    puts = routing.sensor_puts(envelopes).select("ID", "seq", "Timestamp", F.lit(True).alias("is_put"))
    stored = current.select("ID", "seq", "Timestamp", F.lit(False).alias("is_put"))
    items = puts.unionByName(stored).withColumn("ord", F.coalesce(F.col("seq"), F.lit(_LOWEST)))
    with_prev = previous_in_key(items, "ID", "ord", ["seq", "Timestamp"])
    late = with_prev.where(
        F.col("is_put")
        & F.col("Timestamp").isNotNull()
        & F.col("prev_Timestamp").isNotNull()
        & (F.col("Timestamp") < F.col("prev_Timestamp"))
    )
    return late.select("ID", "seq", "Timestamp", "prev_seq", "prev_Timestamp")


def duplicate_puts(envelopes: DataFrame) -> DataFrame:
    """Puts delivered more than once: seq and its row count."""
    counts = envelopes.groupBy("seq").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def _utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def sensor_status_by_day(envelopes: DataFrame) -> DataFrame:
    """Accepted sensor puts per UTC day of put_time and Status as written."""
    puts = routing.sensor_puts(envelopes)
    return puts.groupBy(_utc_day(F.col("put_time")).alias("day"), "Status").agg(
        F.count(F.lit(1)).alias("n_puts")
    )


def sensor_value_stats(envelopes: DataFrame) -> DataFrame:
    """Per sensor ID: puts, puts with a value, and min, max and mean of the values."""
    puts = routing.sensor_puts(envelopes)
    return puts.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_puts"),
        F.count("SensorValue").alias("n_values"),
        F.min("SensorValue").alias("min_value"),
        F.max("SensorValue").alias("max_value"),
        F.avg(F.col("SensorValue").cast("double")).alias("avg_value"),
    )


def config_version_history(envelopes: DataFrame) -> DataFrame:
    """Per config Key: puts, distinct values, and the value of the latest put."""
    puts = routing.config_puts(envelopes)
    return puts.groupBy("Key").agg(
        F.count(F.lit(1)).alias("n_puts"),
        F.countDistinct("Value").alias("n_values"),
        F.max_by("Value", "seq").alias("latest_value"),
    )


def parse_event_puts(envelopes: DataFrame) -> DataFrame:
    """Every accepted event put once, with its JSON payload parsed into user, action and time."""
    puts = jsontext.with_parsed_column(routing.event_puts(envelopes), "Data", "d")
    return puts.select("seq", "PK", *event_payload(F.col("Data"), F.col("d")))


def event_actions_by_user(envelopes: DataFrame) -> DataFrame:
    """Event puts with a parsable payload per user and action, as written."""
    parsed = parse_event_puts(envelopes).where(F.col("data_ok"))
    return parsed.groupBy("user_name", "action").agg(F.count(F.lit(1)).alias("n_puts"))


def sensor_error_outages(envelopes: DataFrame) -> DataFrame:
    """Each unbroken run of ERROR puts of a sensor: its first put, its length and the put that ended it.

    A put's number of good puts so far tells the runs apart; the good put that ends a run is counted
    with it. Runs are then grouped, so a sensor with most of the log is still spread over tasks.
    """
    is_error = F.coalesce(F.upper(F.trim("Status")) == "ERROR", F.lit(False))
    puts = routing.sensor_puts(envelopes).select("ID", "seq", "put_time", is_error.alias("is_error"))
    bad, put = F.col("is_error"), F.struct("seq", "put_time")
    runs = (
        count_in_key(puts, "ID", "seq", ~bad, "n_good")
        .groupBy("ID", (F.col("n_good") - (~bad).cast("int")).alias("run"))
        .agg(
            F.min(F.when(bad, put)).alias("first"),
            F.count_if(bad).alias("n_puts"),
            F.max(F.when(~bad, put)).alias("after"),
        )
    )
    return runs.where("n_puts > 0").select(
        F.col("first.seq").alias("first_seq"),
        "ID",
        F.col("first.put_time").alias("started_at"),
        "n_puts",
        F.col("after.seq").alias("end_seq"),
        F.col("after.put_time").alias("ended_at"),
    )


def _user_puts(envelopes: DataFrame, *others: str) -> DataFrame:
    """Puts of known users with the ``kind`` of their action in lower case and ``others`` of their fields.

    The fields sit behind a one-row generator, so each is taken from the payload once and not again for
    every filter on it.
    """
    fields = F.struct("data_ok", "user_name", F.coalesce(F.lower("action"), F.lit("")).alias("kind"), *others)
    puts = parse_event_puts(envelopes).select("seq", F.inline(F.array(fields)))
    return puts.where("data_ok AND user_name IS NOT NULL").drop("data_ok")


def _login_stretches(puts: DataFrame) -> DataFrame:
    """Each login (``opened``) with the same user's next login or logout (``closed``) and the puts in between.

    A user's logins and logouts cut the log into stretches. Each of them opens one and closes the one
    before, so it is counted with both, and every stretch that a login opened is a session.
    """
    cuts = F.col("kind").isin("login", "logout")
    roles = F.when(cuts, F.array(F.lit("opens"), F.lit("closes"))).otherwise(F.array(F.lit("within")))
    role, put = F.col("role"), F.struct("seq", *[c for c in puts.columns if c not in ("seq", "user_name")])
    stretches = (
        count_in_key(puts, "user_name", "seq", cuts, "n_cuts")
        .withColumn("role", F.explode(roles))
        .groupBy("user_name", (F.col("n_cuts") - (role == "closes").cast("int")).alias("stretch"))
        .agg(
            F.max(F.when(role == "opens", put)).alias("opened"),
            F.max(F.when(role == "closes", put)).alias("closed"),
            F.count_if(role == "within").alias("n_actions"),
        )
    )
    return stretches.where(F.col("opened.kind") == "login")


def user_sessions(envelopes: DataFrame) -> DataFrame:
    """Each Login with the Logout that ended its session, if one did, and the user's puts in between."""
    logged_out = F.col("closed.kind") == "logout"
    return _login_stretches(_user_puts(envelopes, "event_time")).select(
        F.col("opened.seq").alias("login_seq"),
        "user_name",
        F.col("opened.event_time").alias("login_time"),
        F.when(logged_out, F.col("closed.seq")).alias("logout_seq"),
        F.when(logged_out, F.col("closed.event_time")).alias("logout_time"),
        "n_actions",
    )


def users_during_outages(envelopes: DataFrame) -> DataFrame:
    """Per sensor outage, how many user sessions it overlaps and of how many users.

    Both are placed by put order. A session lasts until its user's next login or logout, and what nothing
    ends lasts to the end of the log. So only logins and logouts matter, and not their times.
    """
    outages = sensor_error_outages(envelopes).select(F.col("first_seq").alias("start"), "ID", F.col("end_seq").alias("end"))
    sessions = _login_stretches(_user_puts(envelopes).where("kind IN ('login', 'logout')")).select(
        "user_name", F.col("opened.seq").alias("start"), F.col("closed.seq").alias("end")
    )
    counted = count_overlaps(outages, sessions, "user_name")
    return counted.select(
        F.col("start").alias("first_seq"), "ID", F.col("n_others").alias("n_sessions"), F.col("n_groups").alias("n_users")
    )


def route_summary(routed: DataFrame) -> DataFrame:
    """Accepted routed items: table_name, item_key and seq."""
    return routed.where(F.col("reason").isNull()).select("table_name", "item_key", "seq")


def route_rejects(routed: DataFrame) -> DataFrame:
    """Routed items that cannot be put: table_name, seq and the reason."""
    return routed.where(F.col("reason").isNotNull()).select("table_name", "seq", "reason")


# The same result in DuckDB SQL, over ``store_envelopes`` and ``sensor_state``.
_DUCK_SENSOR_PUTS = """(SELECT DISTINCT ON (seq) seq, put_time, structured.ID AS ID, structured.Timestamp AS Timestamp,
       structured.SensorValue AS SensorValue, structured.Status AS Status
  FROM store_envelopes WHERE target IN ('all', 'structured') AND structured IS NOT NULL
   AND structured.ID IS NOT NULL AND structured.ID <> '')"""
_DUCK_CONFIG_PUTS = """(SELECT DISTINCT ON (seq) seq, kv.Key AS Key, kv.Value AS Value
  FROM store_envelopes WHERE target IN ('all', 'kv') AND kv IS NOT NULL AND kv.Key IS NOT NULL AND kv.Key <> '')"""
_DUCK_EVENT_PUTS = """(SELECT DISTINCT ON (seq) seq, json.PK AS PK, json.Data AS Data
  FROM store_envelopes WHERE target IN ('all', 'json') AND json IS NOT NULL AND json.PK IS NOT NULL AND json.PK <> '')"""

UPSERT_SENSOR_ITEMS_SQL = f"""
SELECT ID, Timestamp, SensorValue, Status, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY seq DESC NULLS LAST) AS rn FROM (
    SELECT ID, Timestamp, SensorValue, Status, seq FROM {_DUCK_SENSOR_PUTS}
    UNION ALL SELECT ID, Timestamp, SensorValue, Status, seq FROM sensor_state))
WHERE rn = 1
"""

UPSERT_EVENT_ITEMS_SQL = f"""
SELECT PK, Data, seq FROM (SELECT *, row_number() OVER (PARTITION BY PK ORDER BY seq DESC) AS rn FROM {_DUCK_EVENT_PUTS})
WHERE rn = 1
"""

UPSERT_CONFIG_ITEMS_SQL = f"""
SELECT Key, Value, seq FROM (SELECT *, row_number() OVER (PARTITION BY Key ORDER BY seq DESC) AS rn FROM {_DUCK_CONFIG_PUTS})
WHERE rn = 1
"""

SENSOR_STATE_CHANGES_SQL = f"""
WITH new AS ({UPSERT_SENSOR_ITEMS_SQL})
SELECT coalesce(n.ID, o.ID) AS ID,
       CASE WHEN o.ID IS NULL THEN 'inserted'
            WHEN n.Timestamp IS NOT DISTINCT FROM o.Timestamp AND n.SensorValue IS NOT DISTINCT FROM o.SensorValue
             AND n.Status IS NOT DISTINCT FROM o.Status AND n.seq IS NOT DISTINCT FROM o.seq THEN 'unchanged'
            ELSE 'updated' END AS change,
       o.seq AS old_seq, n.seq AS new_seq
FROM new n FULL OUTER JOIN sensor_state o ON n.ID = o.ID
"""

LATE_PUTS_SQL = f"""
WITH items AS (
  SELECT ID, seq, Timestamp, true AS is_put FROM {_DUCK_SENSOR_PUTS}
  UNION ALL SELECT ID, seq, Timestamp, false FROM sensor_state),
w AS (SELECT *, lag(seq) OVER o AS prev_seq, lag(Timestamp) OVER o AS prev_Timestamp
      FROM items WINDOW o AS (PARTITION BY ID ORDER BY seq ASC NULLS FIRST))
SELECT ID, seq, Timestamp, prev_seq, prev_Timestamp FROM w
WHERE is_put AND Timestamp IS NOT NULL AND prev_Timestamp IS NOT NULL AND Timestamp < prev_Timestamp
"""

DUPLICATE_PUTS_SQL = "SELECT seq, count(*) AS n_rows FROM store_envelopes GROUP BY seq HAVING count(*) > 1"

SENSOR_STATUS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', put_time) AS DATE) AS day, Status, count(*) AS n_puts FROM {_DUCK_SENSOR_PUTS} GROUP BY 1, 2
"""

SENSOR_VALUE_STATS_SQL = f"""
SELECT ID, count(*) AS n_puts, count(SensorValue) AS n_values, min(SensorValue) AS min_value,
       max(SensorValue) AS max_value, avg(CAST(SensorValue AS DOUBLE)) AS avg_value
FROM {_DUCK_SENSOR_PUTS} GROUP BY ID
"""

CONFIG_VERSION_HISTORY_SQL = f"""
SELECT Key, count(*) AS n_puts, count(DISTINCT Value) AS n_values, arg_max(Value, seq, 1)[1] AS latest_value
FROM {_DUCK_CONFIG_PUTS} GROUP BY Key
"""

ROUTE_ENVELOPES_SQL = """
SELECT 'sensor' AS table_name, structured.ID AS item_key, seq FROM store_envelopes
 WHERE target IN ('all', 'structured') AND structured IS NOT NULL AND structured.ID IS NOT NULL AND structured.ID <> ''
UNION ALL SELECT 'event', json.PK, seq FROM store_envelopes
 WHERE target IN ('all', 'json') AND json IS NOT NULL AND json.PK IS NOT NULL AND json.PK <> ''
UNION ALL SELECT 'config', kv.Key, seq FROM store_envelopes
 WHERE target IN ('all', 'kv') AND kv IS NOT NULL AND kv.Key IS NOT NULL AND kv.Key <> ''
"""

ROUTE_REJECTS_SQL = """
SELECT 'sensor' AS table_name, seq, CASE WHEN structured IS NULL THEN 'missing_item' ELSE 'missing_key' END AS reason
 FROM store_envelopes WHERE target IN ('all', 'structured') AND (structured IS NULL OR structured.ID IS NULL OR structured.ID = '')
UNION ALL SELECT 'event', seq, CASE WHEN json IS NULL THEN 'missing_item' ELSE 'missing_key' END
 FROM store_envelopes WHERE target IN ('all', 'json') AND (json IS NULL OR json.PK IS NULL OR json.PK = '')
UNION ALL SELECT 'config', seq, CASE WHEN kv IS NULL THEN 'missing_item' ELSE 'missing_key' END
 FROM store_envelopes WHERE target IN ('all', 'kv') AND (kv IS NULL OR kv.Key IS NULL OR kv.Key = '')
"""

PARSE_EVENT_PUTS_SQL = f"""
WITH p AS (SELECT seq, PK, Data, coalesce(json_valid(Data) AND trim(Data) LIKE '{{%}}', false) AS data_ok
           FROM {_DUCK_EVENT_PUTS})
SELECT seq, PK, data_ok,
       CASE WHEN data_ok THEN Data->>'User' END AS user_name,
       CASE WHEN data_ok THEN Data->>'Action' END AS action,
       CASE WHEN data_ok AND regexp_matches(Data->>'Time', '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)\\s*$')
            THEN TRY_CAST(Data->>'Time' AS TIMESTAMPTZ) END AS event_time
FROM p
"""

EVENT_ACTIONS_BY_USER_SQL = f"""
SELECT user_name, action, count(*) AS n_puts FROM ({PARSE_EVENT_PUTS_SQL}) WHERE data_ok GROUP BY 1, 2
"""

SENSOR_ERROR_OUTAGES_SQL = f"""
WITH p AS (SELECT *, coalesce(upper(trim(Status)) = 'ERROR', false) AS bad FROM {_DUCK_SENSOR_PUTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY seq) - row_number() OVER (PARTITION BY ID, bad ORDER BY seq) AS run,
             lead(seq) OVER (PARTITION BY ID ORDER BY seq) AS next_seq,
             lead(put_time) OVER (PARTITION BY ID ORDER BY seq) AS next_time FROM p)
SELECT min(seq) AS first_seq, ID, min_by(put_time, seq) AS started_at, count(*) AS n_puts,
       max_by(struct_pack(s := next_seq), seq).s AS end_seq, max_by(struct_pack(t := next_time), seq).t AS ended_at
FROM r WHERE bad GROUP BY ID, run
"""

USER_SESSIONS_SQL = f"""
WITH p AS (SELECT *, lower(action) AS kind, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS place,
                  count(*) OVER (PARTITION BY user_name) AS n_puts
           FROM ({PARSE_EVENT_PUTS_SQL}) WHERE data_ok AND user_name IS NOT NULL),
c AS (SELECT *, lead(kind) OVER w AS next_kind, lead(seq) OVER w AS next_seq, lead(event_time) OVER w AS next_time,
             lead(place) OVER w AS next_place
      FROM p WHERE kind IN ('login', 'logout') WINDOW w AS (PARTITION BY user_name ORDER BY seq))
SELECT seq AS login_seq, user_name, event_time AS login_time,
       CASE WHEN next_kind = 'logout' THEN next_seq END AS logout_seq,
       CASE WHEN next_kind = 'logout' THEN next_time END AS logout_time,
       coalesce(next_place, n_puts + 1) - place - 1 AS n_actions
FROM c WHERE kind = 'login'
"""

USERS_DURING_OUTAGES_SQL = f"""
WITH o AS ({SENSOR_ERROR_OUTAGES_SQL}),
c AS (SELECT user_name, seq, lower(action) AS kind, lead(seq) OVER (PARTITION BY user_name ORDER BY seq) AS until
      FROM ({PARSE_EVENT_PUTS_SQL}) WHERE data_ok AND user_name IS NOT NULL AND lower(action) IN ('login', 'logout')),
s AS (SELECT * FROM c WHERE kind = 'login')
SELECT o.first_seq, o.ID, count(s.seq) AS n_sessions, count(DISTINCT s.user_name) AS n_users
FROM o LEFT JOIN s ON (s.seq < o.end_seq OR o.end_seq IS NULL) AND (s.until > o.first_seq OR s.until IS NULL)
GROUP BY o.first_seq, o.ID
"""

SNAPSHOT_EXPORT_SQL = "SELECT ID, Timestamp, CAST(SensorValue AS DOUBLE) AS SensorValue, Status, seq FROM sensor_state"

SNAPSHOT_EXPORT_CONFIGS_SQL = UPSERT_CONFIG_ITEMS_SQL

SNAPSHOT_EXPORT_EVENTS_SQL = UPSERT_EVENT_ITEMS_SQL

SNAPSHOT_PREVIEW_SQL = "SELECT * FROM sensor_state ORDER BY ID LIMIT 3"
