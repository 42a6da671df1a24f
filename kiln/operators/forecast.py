"""Each machine's peak temperature ten minutes ahead, learned from its past windows.

A linear model looks at how far a machine's recent temperatures lie from its
own long-term mean: falling, rising or swinging back. It is learned anew for
every minute that is forecast, from windows at least ``ahead`` minutes older,
so no forecast knows anything of its own future. What the model needs of the
past are sums over all machines, one row per forecast minute; only these are
solved in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.config import GoldSettings, Rules
from kiln.session import materialize

# Minutes before the time of the forecast, as bands whose mean temperatures the model weighs.
BANDS = ((0, 1), (2, 3), (4, 6), (7, 10), (11, 15), (16, 20), (21, 30), (31, 40))
# Keeps weights small while there is little to learn from.
RIDGE = 100.0
DECIMALS = 3


def _history(gold: DataFrame, ahead: int) -> DataFrame:
    """Every window with what was known of its machine ``ahead`` minutes earlier.

    ``usual`` is the machine's mean peak until then, null if there was none;
    ``x_*`` are the bands' distances from it, 0 where a band has no window.
    """
    minute = F.floor(F.unix_micros("window_start") / F.lit(60_000_000))
    machine = Window.partitionBy("machine_id").orderBy("minute")

    def mean(column: str, first: int, last: int) -> Column:
        return F.avg(column).over(machine.rangeBetween(first, last))

    known = gold.withColumn("minute", minute).select(
        "machine_id", "window_start", "max_temperature", "minute",
        mean("max_temperature", Window.unboundedPreceding, -ahead).alias("usual"),
        *(mean("avg_temperature", -ahead - b, -ahead - a).alias(f"band_{i}") for i, (a, b) in enumerate(BANDS)))
    return known.select(
        "machine_id", "window_start", "max_temperature", "minute", "usual",
        *(F.coalesce(F.col(f"band_{i}") - F.col("usual"), F.lit(0.0)).alias(f"x_{i}") for i in range(len(BANDS))))


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weights that fit the summed past of each minute best."""
    import numpy as np

    for sums in batches:
        weights = []
        for row in sums.itertuples():
            n = len(row.xy)
            squares = np.array(row.xx).reshape(n, n) + RIDGE * np.eye(n)
            weights.append(np.linalg.solve(squares, np.array(row.xy)).tolist())
        yield pd.DataFrame({"minute": sums["minute"], "mean": sums["mean"], "weights": weights})


def overheating_forecast(
    gold: DataFrame, ahead: int = 10, minutes: int = 60, settings: GoldSettings = GoldSettings(), rules: Rules = Rules()
) -> DataFrame:
    """Forecast and actual peak temperature of every window of the last ``minutes`` minutes.

    A machine never seen before is expected to be as warm as all machines were
    on average; before there is any past at all, at the middle of the valid range.
    """
    history = materialize(_history(gold, ahead))
    last = history.select(F.max("minute")).scalar()
    features = [F.col(f"x_{i}") for i in range(len(BANDS))] + [F.lit(1.0)]
    miss = F.col("max_temperature") - F.col("usual")
    # Everything older than the first forecast can use is one row; then a row for each minute.
    past = history.groupBy(F.greatest("minute", last - minutes - ahead).alias("minute")).agg(
        F.sum("max_temperature").alias("total"), F.count("max_temperature").alias("n"),
        *(F.sum(a * b * F.when(miss.isNotNull(), 1.0)).alias(f"xx_{i}_{j}")
          for i, a in enumerate(features) for j, b in enumerate(features) if j <= i),
        *(F.sum(a * miss).alias(f"xy_{i}") for i, a in enumerate(features)))
    # A row for every minute to forecast, also where the minute before has no window.
    wanted = history.select(F.max("minute").alias("last")).select(
        F.explode(F.sequence(F.col("last") - minutes + 1, F.col("last"))).alias("minute"))
    known = Window.orderBy("minute").rangeBetween(Window.unboundedPreceding, -ahead)

    def upto(name: str) -> Column:
        return F.coalesce(F.sum(name).over(known), F.lit(0.0))

    size = range(len(features))
    summed = past.unionByName(wanted, allowMissingColumns=True).select(
        "minute", "n", (F.sum("total").over(known) / F.sum("n").over(known)).alias("mean"),
        F.array(*(upto(f"xx_{max(i, j)}_{min(i, j)}") for i in size for j in size)).alias("xx"),
        F.array(*(upto(f"xy_{i}") for i in size)).alias("xy")).filter("n IS NULL").drop("n")
    models = summed.mapInPandas(_solved, "minute long, mean double, weights array<double>")

    middle = sum(rules.temperature) / 2
    learned = sum((x * F.col("weights")[i] for i, x in enumerate(features)), F.col("usual"))
    forecast = F.coalesce(learned, "mean", F.lit(middle))
    bounded = F.greatest(F.lit(rules.temperature[0]), F.least(F.lit(rules.temperature[1]), forecast))
    # One model per forecast minute, so the broadcast has ``minutes`` rows.
    return history.join(F.broadcast(models), "minute").select(
        "machine_id", "window_start", "max_temperature", F.round(bounded, DECIMALS).alias("forecast_temperature"),
    ).withColumn("expects_overheating", F.col("forecast_temperature") > settings.overheat_threshold)
