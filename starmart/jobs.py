"""Runnable jobs: each takes a session and the folder holding the input tables, and returns a DataFrame.

These are the library's entry points for scheduled runs. Jobs that publish (tables, views, files)
do so under the session's output folder (see ``starmart.session.output_root``) and return what they
published, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks, routing
from starmart.operators.publish import publish_table, register_parquet_view
from starmart.plans import dimensions, facts, financials, ingest, keyed, keyed_store, patients, warehouse
from starmart.session import new_run_dir, table_path
from starmart.sources import export_lines, snapshots, staged_csv, tables
from starmart.streaming import activity, csv_ingest, event_puts, snapshots as periodic
from starmart.streaming.common import stored_table_glob

log = logging.getLogger("starmart")

# The sensor statuses the put log may carry.
SENSOR_STATUSES = ["OK", "WARNING", "ERROR"]

# ---------------------------------------------------------------------------------------------
# Warehouse: dimensions and the KPI view


def appointment_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the KPI view over the fact table with the default calendar, and return it."""
    register_parquet_view(spark, "fact_appointments", table_path(tables_dir, "appointments"))
    publish_table(spark, dimensions.dim_date(spark).coalesce(1), "dim_date_default")
    return financials.publish_financials_view(
        spark,
        "fact_appointments",
        "dim_date_default",
        "appointment_financials",
        financials.default_calendar_days(),
    )


def appointment_financials_fact_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows with the calendar spanning the fact table's own dates."""
    return financials.financials_fact_span(tables.facts(spark, tables_dir))


def dim_date_fact_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension from the earliest to the latest appointment date."""
    return dimensions.dim_date_span(tables.facts(spark, tables_dir))


def dim_dentist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the dentist dimension table."""
    return publish_table(spark, dimensions.dim_dentist(tables.facts(spark, tables_dir)), "dim_dentist")


def dim_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the patient dimension table."""
    return publish_table(spark, dimensions.dim_patient(tables.facts(spark, tables_dir)), "dim_patient")


def dim_patient_per_row_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the patient dimension whose ages are the smallest of one draw per visit."""
    patients = dimensions.dim_patient(tables.facts(spark, tables_dir), per_row_minimum=True)
    return publish_table(spark, patients, "dim_patient_per_row_minimum")


def dim_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the treatment dimension table."""
    return publish_table(spark, dimensions.dim_treatment(tables.facts(spark, tables_dir)), "dim_treatment")


# ---------------------------------------------------------------------------------------------
# KPI reports


def specialization_treatment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per dentist specialization and treatment: KPI rows joined with the two dimensions."""
    fx = tables.facts(spark, tables_dir)
    return financials.specialization_treatment_revenue(fx, dimensions.dim_dentist(fx), dimensions.dim_treatment(fx))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of KPI rows: volume, billed, covered and paid sums, mean patient share, weekend volume."""
    return financials.monthly_kpis(tables.facts(spark, tables_dir))


def weekend_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday KPI rows: volume, billed sum and mean patient share."""
    return financials.weekend_vs_weekday(tables.facts(spark, tables_dir))


def dentist_patient_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dentist: specialization, KPI-row volume, patient payments and mean patient share."""
    return financials.dentist_patient_share(tables.facts(spark, tables_dir))


def treatment_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per treatment and month: KPI-row count and billed sum."""
    return financials.treatment_volume_by_month(tables.facts(spark, tables_dir))


def top_patients_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 patients who paid most over KPI rows, ranked (ties to the smaller id)."""
    return financials.top_patients_by_payment(tables.facts(spark, tables_dir))


def underpaid_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows whose coverage plus payment falls short of the billed cost."""
    return financials.underpaid_appointments(tables.facts(spark, tables_dir))


def unmatched_calendar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates of KPI rows outside the default calendar, with the rows each affects."""
    return financials.unmatched_calendar_dates(tables.facts(spark, tables_dir))


def dentist_weekday_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments per dentist and day of week."""
    return financials.dentist_weekday_load(tables.facts(spark, tables_dir))


def patient_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: rows, distinct days, first and last visit, total paid."""
    return financials.patient_visit_summary(tables.facts(spark, tables_dir))


def patient_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first visit, how many of its patients came again in each later month."""
    return financials.patient_cohort_retention(tables.facts(spark, tables_dir))


def kpi_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows and money by specialization, treatment and month, with all subtotals and the total."""
    return patients.kpi_subtotals(tables.facts(spark, tables_dir))


def frequent_treatment_sets(spark: SparkSession, tables_dir: str, min_share: float = 0.2) -> DataFrame:
    """Every set of treatments that a large share of patients has had."""
    return patients.frequent_treatment_sets(tables.facts(spark, tables_dir), min_share)


def treatment_payment_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per treatment, the exact median and 95th percentile of patients' payments."""
    return patients.treatment_payment_percentiles(tables.facts(spark, tables_dir))


def patients_in_month_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each month's patients; return how many came in every range of months."""
    path = new_run_dir(spark, "patients_by_month")
    return patients.patients_in_month_ranges(
        patients.store_month_summaries(spark, tables.facts(spark, tables_dir), path)
    )


# ---------------------------------------------------------------------------------------------
# Data checks


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL appointment ids among the KPI rows (appointment_financials)."""
    return checks.not_null(financials.kpi_rows(tables.facts(spark, tables_dir)), "appointment_id")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment ids repeated among the KPI rows (appointment_financials)."""
    return checks.unique(financials.kpi_rows(tables.facts(spark, tables_dir)), "appointment_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor statuses in the put log other than OK, WARNING and ERROR, compared exactly."""
    return checks.accepted_values(tables.envelopes(spark, tables_dir), "structured.Status", SENSOR_STATUSES)


def check_accepted_values_case_blind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor statuses in the put log outside OK, WARNING and ERROR, ignoring case."""
    return checks.accepted_values(
        tables.envelopes(spark, tables_dir), "structured.Status", SENSOR_STATUSES, case_blind=True
    )


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the warehouse's twelve checks, write the report and failing rows, return the report."""
    relations = warehouse.relations(tables.facts(spark, tables_dir))
    # The dimensions are small (one row per id) and each is checked two or three times.
    for name in ("dim_dentist", "dim_patient", "dim_treatment"):
        relations[name] = relations[name].persist()
    try:
        return checks.write_check_results(spark, relations, new_run_dir(spark, "check_report"))
    finally:
        for name in ("dim_dentist", "dim_patient", "dim_treatment"):
            relations[name].unpersist()


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per treatment_id of the fact table."""
    return checks.value_frequencies(tables.facts(spark, tables_dir), "treatment_id")


# ---------------------------------------------------------------------------------------------
# Fact table maintenance


def duplicate_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment ids loaded more than once, telling exact re-loads from conflicting rows."""
    return facts.duplicate_appointments(tables.facts(spark, tables_dir))


def coverage_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose coverage plus payment differs from the cost, with the difference."""
    return facts.coverage_mismatch(tables.facts(spark, tables_dir))


def deduplicate_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table without exact duplicate rows to a new folder; return it."""
    return facts.write_deduplicated(spark, tables.facts(spark, tables_dir), new_run_dir(spark, "deduplicated_facts"))


def partition_facts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the fact table partitioned by appointment month as a new version behind the view
    ``fact_appointments_by_month``; return it read back."""
    location = new_run_dir(spark, "facts_by_month")
    return facts.publish_partitioned_by_month(spark, tables.facts(spark, tables_dir), "fact_appointments_by_month", location)


def cluster_facts_by_patient_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table so that filters on patient, date or both skip most files; return it read back."""
    return facts.write_clustered(spark, tables.facts(spark, tables_dir), new_run_dir(spark, "facts_clustered"))


def export_facts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the fact table as CSV with a header as a new version of the CSV table
    ``fact_appointments_csv``; return it read back."""
    location = new_run_dir(spark, "facts_csv")
    return facts.publish_csv_export(spark, tables.facts(spark, tables_dir), "fact_appointments_csv", location)


# ---------------------------------------------------------------------------------------------
# Warehouse refresh


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish all warehouse relations, check them, and report their row counts."""
    return warehouse.refresh(spark, table_path(tables_dir, "appointments"), new_run_dir(spark, "warehouse"))


# ---------------------------------------------------------------------------------------------
# Keyed store: routing and upserts


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the put log once, writing each table's puts and the rejects; return all routed items."""
    target = new_run_dir(spark, "routed_puts")
    return routing.write_routed(tables.envelopes(spark, tables_dir), target)


def route_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the put log into sensor, event and config puts; return the accepted items."""
    return keyed.route_summary(_routed(spark, tables_dir))


def route_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the put log and return the quarantined items that cannot be put, with the reason."""
    return keyed.route_rejects(_routed(spark, tables_dir))


def _write_state(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    target = new_run_dir(spark, f"state/{name}")
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def upsert_sensor_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the logged sensor puts to the stored sensor table; write the new state to a new folder."""
    new = keyed.upsert_sensors(tables.envelopes(spark, tables_dir), tables.sensor_state(spark, tables_dir))
    return _write_state(spark, new, "sensor_items")


def upsert_event_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the event table from the logged event puts; write it to a new folder."""
    return _write_state(spark, keyed.upsert_events(tables.envelopes(spark, tables_dir)), "event_items")


def upsert_config_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the config table from the logged config puts; write it to a new folder."""
    return _write_state(spark, keyed.upsert_configs(tables.envelopes(spark, tables_dir)), "config_items")


def sensor_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensor items the logged puts insert, update or leave unchanged."""
    return keyed.sensor_state_changes(tables.envelopes(spark, tables_dir), tables.sensor_state(spark, tables_dir))


def late_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor puts overwriting an item whose reading time is newer than their own."""
    return keyed.late_puts(tables.envelopes(spark, tables_dir), tables.sensor_state(spark, tables_dir))


def duplicate_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts delivered more than once in the put log."""
    return keyed.duplicate_puts(tables.envelopes(spark, tables_dir))


def sensor_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sensor puts per UTC day of put time and status."""
    return keyed.sensor_status_by_day(tables.envelopes(spark, tables_dir))


def sensor_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor id: puts, puts with a value, and min, max and mean value."""
    return keyed.sensor_value_stats(tables.envelopes(spark, tables_dir))


def config_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config key: puts, distinct values and the latest value."""
    return keyed.config_version_history(tables.envelopes(spark, tables_dir))


def parse_event_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted event put once, with its JSON payload parsed into user, action and time."""
    return keyed.parse_event_puts(tables.envelopes(spark, tables_dir))


def event_actions_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event puts with a parsable payload per user and action."""
    return keyed.event_actions_by_user(tables.envelopes(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's logins with the logout that ended the session and the number of puts in between."""
    return keyed.user_sessions(tables.envelopes(spark, tables_dir))


def sensor_error_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of ERROR readings per sensor: when it began, how long it was, when it ended."""
    return keyed.sensor_error_outages(tables.envelopes(spark, tables_dir))


def users_during_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor outage with the user sessions and users that it overlaps."""
    return keyed.users_during_outages(tables.envelopes(spark, tables_dir))


def apply_puts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the keyed tables up to date month by month, rewriting only the parts that a month's puts touch;
    return each month's changes."""
    return keyed_store.apply_puts_by_month(
        spark,
        tables.envelopes(spark, tables_dir),
        tables.sensor_state(spark, tables_dir),
        new_run_dir(spark, "keyed_store_by_month"),
    )


def keyed_store_to_parquet(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, prefix: str | None = None
) -> DataFrame:
    """Apply the logged puts, export each keyed table as a snapshot under ``prefix``, and convert the
    snapshots to typed Parquet; return the datasets together."""
    run = new_run_dir(spark, "keyed_store_to_parquet")
    return keyed_store.store_to_parquet(
        spark,
        tables.envelopes(spark, tables_dir),
        tables.sensor_state(spark, tables_dir),
        run,
        as_of or dt.datetime.now(dt.timezone.utc),
        prefix or f"{run}/keyvalue",
    )


# ---------------------------------------------------------------------------------------------
# Keyed store: JSON Lines snapshots

SENSOR_SNAPSHOT_SCHEMA = "ID string, Timestamp bigint, SensorValue double, Status string, seq bigint"
CONFIG_SNAPSHOT_SCHEMA = "Key string, Value string, seq bigint"


def snapshot_export(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Export the stored sensor table as one timestamped JSON Lines snapshot; return it read back."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    prefix = new_run_dir(spark, "keyvalue")
    count, path = snapshots.export_snapshot(
        tables.sensor_state(spark, tables_dir), prefix, routing.SNAPSHOT_TABLE_NAMES["sensor"], as_of
    )
    log.info("snapshot_export: %d items exported to %s", count, path)
    if path is None:
        return spark.createDataFrame([], SENSOR_SNAPSHOT_SCHEMA)
    return snapshots.read_snapshot(spark, path, SENSOR_SNAPSHOT_SCHEMA)


def snapshot_export_configs(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Build the config table from the put log, store it, and export it as one snapshot; return it read back."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    prefix = new_run_dir(spark, "keyvalue")
    configs = upsert_config_items(spark, tables_dir)
    count, path = snapshots.export_snapshot(configs, prefix, routing.SNAPSHOT_TABLE_NAMES["config"], as_of)
    log.info("snapshot_export_configs: %d items exported to %s", count, path)
    if path is None:
        return spark.createDataFrame([], CONFIG_SNAPSHOT_SCHEMA)
    return snapshots.read_snapshot(spark, path, CONFIG_SNAPSHOT_SCHEMA)


def snapshot_export_events(
    spark: SparkSession,
    tables_dir: str,
    table: str = "event",
    as_of: dt.datetime | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Build a keyed table (event, sensor or config) from the put log, store it, and export it as one
    snapshot under ``prefix``; return it read back."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    upserts = {"event": upsert_event_items, "config": upsert_config_items, "sensor": upsert_sensor_items}
    items = upserts[table](spark, tables_dir)
    count, path = snapshots.export_snapshot(
        items, prefix or new_run_dir(spark, "keyvalue"), routing.SNAPSHOT_TABLE_NAMES[table], as_of
    )
    log.info("snapshot_export_events: %d items exported to %s", count, path)
    if path is None:
        return spark.createDataFrame([], items.schema)
    return snapshots.read_snapshot(spark, path, items.schema)


def snapshot_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three stored sensor items by key, as the export logs them (a top-3 by ID)."""
    return tables.sensor_state(spark, tables_dir).orderBy("ID").limit(3)


def _write_dataset(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    target = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def convert_sensor_exports_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sensor items from earlier snapshot lines, written as Parquet and read back."""
    items = export_lines.sensor_items(tables.export_lines(spark, tables_dir)).drop("stamp")
    return _write_dataset(spark, items, "parquet/sensor_readings")


def convert_event_exports_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event items from earlier snapshot lines with their payload unpacked, as Parquet, read back."""
    items = export_lines.event_items(tables.export_lines(spark, tables_dir))
    return _write_dataset(spark, items, "parquet/user_events")


def convert_config_exports_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config items from earlier snapshot lines, written as Parquet and read back."""
    items = export_lines.config_items(tables.export_lines(spark, tables_dir))
    return _write_dataset(spark, items, "parquet/app_config")


def export_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines that are not one complete JSON object, written to a quarantine table."""
    return _write_dataset(spark, export_lines.rejects(tables.export_lines(spark, tables_dir)), "quarantine/export_lines")


def latest_exported_sensor_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest exported state of every sensor item over all sensor snapshots."""
    return export_lines.latest_sensor_items(tables.export_lines(spark, tables_dir))


def sensor_changes_between_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor items added, removed or changed from each exported snapshot to the next."""
    return export_lines.sensor_changes(tables.export_lines(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Staged CSV files


def _load(spark: SparkSession, tables_dir: str, binding: str) -> DataFrame:
    run = new_run_dir(spark, f"csv_load_by_{binding}")
    result = ingest.load_staged_csv(
        spark, tables.csv_lines(spark, tables_dir), f"{run}/fact_appointments", run, binding
    )
    summary = ingest.loaded_per_file(result.report).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows_loaded").alias("rows")
    ).first()
    log.info("loaded %s rows from %s files; per-file report in %s/report", summary["rows"], summary["files"], run)
    return result.loaded


def load_appointment_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staged CSV files into a fact table binding fields by position; return the loaded rows."""
    return _load(spark, tables_dir, "position")


def load_appointment_csv_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staged CSV files into a fact table binding fields by header name; return the loaded rows."""
    return _load(spark, tables_dir, "name")


def append_csv_files(spark: SparkSession, csv_path: str, fact_path: str) -> DataFrame:
    """Append the CSV files under ``csv_path`` to the fact table stored at ``fact_path``, each file all
    or nothing and bound by header name; return the rows loaded per file."""
    run = new_run_dir(spark, "csv_files")
    return ingest.loaded_per_file(ingest.load_csv_files(spark, csv_path, fact_path, run).report)


def refresh_from_csv_files(spark: SparkSession, csv_path: str, fact_path: str) -> DataFrame:
    """Append CSV files to the stored fact table, rebuild and check the warehouse; return the KPI view."""
    append_csv_files(spark, csv_path, fact_path)
    warehouse.refresh(spark, fact_path, new_run_dir(spark, "warehouse"))
    return spark.table("appointment_financials")


def csv_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every staged data line that fails by-name validation, with the reason."""
    return ingest.write_line_rejects(spark, tables.csv_lines(spark, tables_dir), new_run_dir(spark, "quarantine/csv_lines"))


def csv_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: data lines, invalid lines and whether it would load (by-name rules)."""
    lines = tables.csv_lines(spark, tables_dir)
    return staged_csv.file_report(lines, staged_csv.bind_by_name(lines))


def convert_staged_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every valid staged line (files with a complete header) to typed Parquet."""
    return ingest.convert_to_parquet(spark, tables.csv_lines(spark, tables_dir), new_run_dir(spark, "parquet/facts"))


def csv_binding_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files whose header order differs from the fact table's."""
    return staged_csv.binding_mismatches(tables.csv_lines(spark, tables_dir))


def staged_file_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file, how many of its appointments are stored already or also come in another file."""
    lines = tables.csv_lines(spark, tables_dir)
    valid = staged_csv.valid_rows(staged_csv.bind_by_name(lines))
    return staged_csv.file_overlaps(lines, valid, tables.facts(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Streaming jobs (here run once over everything available; pass a processing time to keep running)


def stream_event_puts_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the put log, parse event puts and append each put once to Parquet; return the dataset."""
    run = new_run_dir(spark, "stream_event_puts")
    query = event_puts.run(spark, stored_table_glob(tables_dir, "store_envelopes"), f"{run}/events", f"{run}/checkpoint")
    query.awaitTermination()
    return event_puts.read_result(spark, f"{run}/events")


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream staged CSV line files into the fact table, each file all or nothing; return what loaded."""
    run = new_run_dir(spark, "stream_csv_ingest")
    source = stored_table_glob(tables_dir, "appointment_csv_lines")
    query = csv_ingest.run(spark, source, f"{run}/facts", f"{run}/checkpoint")
    query.awaitTermination()
    return csv_ingest.read_result(spark, f"{run}/facts")


def periodic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream sensor puts into the sensor table, exporting a snapshot per batch; return the last one."""
    run = new_run_dir(spark, "periodic_snapshot")
    query = periodic.run(
        spark,
        stored_table_glob(tables_dir, "store_envelopes"),
        tables.sensor_state(spark, tables_dir),
        f"{run}/state",
        f"{run}/keyvalue",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return periodic.last_snapshot(spark, f"{run}/keyvalue")


def live_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the put log and keep each user's unbroken spells of activity; return them all."""
    run = new_run_dir(spark, "live_activity_sessions")
    activity.run(spark, stored_table_glob(tables_dir, "store_envelopes"), run, f"{run}/checkpoint").awaitTermination()
    return activity.all_sessions(spark, run)
