"""Column lists and Spark schemas of the warehouse and keyed-store tables."""

from pyspark.sql import types as T

# The fact table's columns, in the order of its CSV files and of every fact output.
FACT_COLUMNS = [
    "appointment_id",
    "patient_id",
    "treatment_id",
    "dentist_id",
    "appointment_date",
    "total_cost",
    "insurance_coverage",
    "patient_payment",
]
ID_COLUMNS = ["appointment_id", "patient_id", "treatment_id", "dentist_id"]
AMOUNT_COLUMNS = ["total_cost", "insurance_coverage", "patient_payment"]

MONEY = T.DecimalType(12, 2)
SUM_MONEY = T.DecimalType(22, 2)
PERCENT = T.DecimalType(20, 2)

FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ID_COLUMNS]
    + [T.StructField("appointment_date", T.DateType())]
    + [T.StructField(c, MONEY) for c in AMOUNT_COLUMNS]
)

SENSOR_ITEM = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Timestamp", T.LongType()),
        T.StructField("SensorValue", MONEY),
        T.StructField("Status", T.StringType()),
    ]
)
EVENT_ITEM = T.StructType([T.StructField("PK", T.StringType()), T.StructField("Data", T.StringType())])
CONFIG_ITEM = T.StructType([T.StructField("Key", T.StringType()), T.StructField("Value", T.StringType())])

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("put_time", T.TimestampType()),
        T.StructField("structured", SENSOR_ITEM),
        T.StructField("json", EVENT_ITEM),
        T.StructField("kv", CONFIG_ITEM),
    ]
)

SENSOR_STATE_SCHEMA = T.StructType(list(SENSOR_ITEM.fields) + [T.StructField("seq", T.LongType())])

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Table name -> schema, for reading the stored tables without schema inference.
TABLE_SCHEMAS = {
    "appointments": FACT_SCHEMA,
    "store_envelopes": ENVELOPE_SCHEMA,
    "sensor_state": SENSOR_STATE_SCHEMA,
    "appointment_csv_lines": LINES_SCHEMA,
    "export_lines": LINES_SCHEMA,
}
