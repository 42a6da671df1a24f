"""Input that arrives in other shapes than one fresh file: many parts, old files, streams."""

import os
import time

import pyarrow.parquet as pq

from kiln.operators.quality import clean_events
from kiln.operators.reports import approx_active_machines
from kiln.plans import jobs
from kiln.schemas import BRONZE_SCHEMA
from kiln.sources.tables import stream_table


def _split(data_dir, scratch, parts=4):
    table = pq.read_table(f"{data_dir}/sf0.001/sensor_readings.parquet")
    os.makedirs(f"{scratch}/sensor_readings.parquet")
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), f"{scratch}/sensor_readings.parquet/part-{k}.parquet")


def test_silver_reads_a_table_of_many_files(spark, data_dir, scratch):
    _split(data_dir, scratch)
    one = jobs.refine_silver(spark, f"{data_dir}/sf0.001")
    many = jobs.refine_silver(spark, scratch)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_active_machines_run_on_a_stream(spark, data_dir, scratch):
    _split(data_dir, scratch)
    silver = clean_events(stream_table(spark, f"{scratch}/sensor_readings.parquet", BRONZE_SCHEMA))
    counted = approx_active_machines(silver.withWatermark("event_time", "2 minutes"))
    query = (counted.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/checkpoint").start(f"{scratch}/active"))
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/active").count() > 0
