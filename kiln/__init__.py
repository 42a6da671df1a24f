"""kiln: an incremental sensor-telemetry pipeline on Apache Spark.

Machines land JSON readings; ``kiln`` ingests them unchanged into a bronze
table, validates and types them into silver, aggregates watermarked
one-minute metrics per machine into gold, logs every run, and reports on
quality, freshness and machine health. Every transform is a DataFrame
function that serves both batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
