"""Fixed schemas of the landing events and of every layer table.

Nothing is ever inferred: every reader and every empty table is given one
of these, so a layer reads with the same types whether it holds rows or not.
"""

from pyspark.sql import types as T

EVENT_FIELDS = ("machine_id", "temperature", "humidity", "vibration", "status", "timestamp")
MEASURES = ("temperature", "humidity", "vibration")

# One reading as a machine sends it: six nullable fields, time as text.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("vibration", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)

# Bronze: the event unchanged, plus where and when it was ingested.
BRONZE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

# Silver: valid, typed readings; the text time is replaced by the parsed instant.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("vibration", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# A valid reading with the time it was ingested.
DATED_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("ingested_at", T.TimestampType(), True)])

# Gold: one row per machine and closed one-minute window.
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("avg_temperature", T.DoubleType(), True),
        T.StructField("max_temperature", T.DoubleType(), True),
        T.StructField("avg_vibration", T.DoubleType(), True),
        T.StructField("event_count", T.LongType(), True),
        T.StructField("error_count", T.LongType(), True),
        T.StructField("is_overheating", T.BooleanType(), True),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)

# Live gold: open windows too, with the ingest times of their last reading and of the first that raised an alert.
LIVE_GOLD_SCHEMA = T.StructType(
    [
        *GOLD_SCHEMA.fields,
        T.StructField("last_changed_at", T.TimestampType(), True),
        T.StructField("alerted_at", T.TimestampType(), True),
    ]
)

# Run log: one audit row per incremental run.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("run_timestamp", T.TimestampType(), False),
        T.StructField("landing_files_added", T.LongType(), False),
        T.StructField("bronze_rows_added", T.LongType(), False),
        T.StructField("silver_rows_added", T.LongType(), False),
        T.StructField("gold_windows_added", T.LongType(), False),
        T.StructField("bronze_rows_total", T.LongType(), False),
        T.StructField("silver_rows_total", T.LongType(), False),
        T.StructField("gold_windows_total", T.LongType(), False),
        T.StructField("rejected_rows_total", T.LongType(), False),
        T.StructField("quality_rate_pct", T.DoubleType(), False),
        T.StructField("duration_seconds", T.DoubleType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)

# Alerts: overheating or erroring windows, as the dashboard lists them.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("max_temperature", T.DoubleType(), True),
        T.StructField("error_count", T.LongType(), True),
        T.StructField("is_overheating", T.BooleanType(), True),
        T.StructField("alert_type", T.StringType(), True),
    ]
)
