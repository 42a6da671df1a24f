"""Normalisation, validation, quarantine and fault injection of raw readings.

All transforms are ``DataFrame -> DataFrame`` and work unchanged on batch
tables and on streams. None of them shuffles except the small summaries
(``null_profile``, ``rejects_by_rule``, ``fault_detection_summary``), which
aggregate map-side first, so a hot machine costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.config import DEFAULT_FAULT_RATE, FAULT_KINDS, RULE_NAMES, Rules
from kiln.functions.rules import first_failed_rule, is_valid
from kiln.functions.time import parse_event_time
from kiln.schemas import EVENT_FIELDS, MEASURES, SILVER_SCHEMA

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed exactly once per row.

    The parse is produced by a one-element ``inline``, a boundary that filters
    on ``event_time`` cannot be pushed through. Without it Catalyst would
    substitute the whole parse expression into the filter below the
    projection and evaluate it twice, and filter predicates get no
    common-subexpression elimination, which made the silver rules four times
    slower.
    """
    parsed = F.struct(parse_event_time("timestamp").alias("event_time"))
    return raw.select("*", F.inline(F.array(parsed)))


def normalize_events(raw: DataFrame) -> DataFrame:
    """Type the measures, lower-case the status and parse ``event_time``; drops nothing.

    The text ``timestamp`` is kept; ``event_time`` is null where it does not parse.
    """
    return with_event_time(raw).withColumns(
        {
            **{m: F.col(m).cast("double") for m in MEASURES},
            "status": F.lower(F.col("status")),
        }
    )


def valid_filter(rules: Rules = Rules()) -> Column:
    """Plain conjunction of the six rules over normalised columns.

    Written without ``coalesce`` so the range and null tests reach the
    Parquet scan as pushed filters; a null verdict drops the row, which is
    what a filter must do.
    """
    t_lo, t_hi = rules.temperature
    h_lo, h_hi = rules.humidity
    v_lo, v_hi = rules.vibration
    return (
        F.col("machine_id").isNotNull()
        & F.col("temperature").between(float(t_lo), float(t_hi))
        & F.col("humidity").between(float(h_lo), float(h_hi))
        & F.col("vibration").between(float(v_lo), float(v_hi))
        & F.col("status").isin(*rules.statuses)
        & F.col("event_time").isNotNull()
    )


def clean_events(raw: DataFrame, rules: Rules = Rules(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows: normalise, keep rows passing all six rules, project the silver schema.

    ``keep`` names extra raw columns to carry along (for example ``ingested_at``).
    """
    return normalize_events(raw).filter(valid_filter(rules)).select(*SILVER_COLUMNS, *keep)


def from_future(max_ahead: str) -> Column:
    """Whether ``event_time`` lies more than ``max_ahead`` after ``ingested_at``; never null."""
    return F.coalesce(F.col("event_time") > F.col("ingested_at") + F.expr(f"INTERVAL {max_ahead}"), F.lit(False))


def unique_readings(silver: DataFrame) -> DataFrame:
    """One row for each distinct reading, however often and however late it was repeated.

    All columns count, and 0.0 equals -0.0. On a stream, Spark's state keeps
    every reading seen. Rows are dealt out by all their columns, so a machine
    that sends a third of them burdens no single task.
    """
    measures = {m: F.when(F.col(m) == 0, F.lit(0.0)).otherwise(F.col(m)) for m in MEASURES}
    return silver.withColumns(measures).dropDuplicates(list(SILVER_COLUMNS))


def validate_events(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every raw row with a never-null ``is_valid`` and the first failing rule number."""
    parsed = F.col("event_time")
    return (
        with_event_time(raw)
        .withColumns(
            {
                "is_valid": is_valid(rules, parsed),
                "failed_rule": first_failed_rule(rules, parsed),
            }
        )
        .drop("event_time")
    )


def corrupt_rows(bronze: DataFrame) -> DataFrame:
    """Raw rows showing a typical fault: no id, status ``melting``, time ``abc`` or temperature above 150.

    A quick probe that bronze keeps bad rows; humidity and vibration faults are
    deliberately not looked for (``validate_events`` is the full check).
    NaN counts as greater than every number, so NaN temperatures match.
    """
    return bronze.filter(
        F.col("machine_id").isNull()
        | (F.col("status") == "melting")
        | (F.col("timestamp") == "abc")
        | (F.col("temperature") > 150)
    )


def silver_violations(silver: DataFrame) -> DataFrame:
    """One row, ``violations``: silver rows that a correct silver can never hold. Should be 0."""
    bad = (
        F.col("machine_id").isNull()
        | (F.col("status") == "melting")
        | (F.col("temperature") > 150)
        | F.col("event_time").isNull()
    )
    return silver.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("violations"))


def null_profile(df: DataFrame, columns: tuple[str, ...] = EVENT_FIELDS) -> DataFrame:
    """One row of ``<column>_nulls`` counts; 0 (never null) on an empty input."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns])


def _rules_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(num, name) for num, name in RULE_NAMES.items()], "rule int, rule_name string"
    )


def rejects_by_rule(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rejected raw rows counted by the first rule they break; all six rules, 0 when none."""
    counts = (
        validate_events(raw, rules)
        .select(F.col("failed_rule").alias("rule"))
        .filter(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    # Both sides have at most six rows.
    return (
        _rules_table(raw.sparkSession)
        .join(F.broadcast(counts), "rule", "left")
        .select("rule", "rule_name", F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"))
        .orderBy("rule")
    )


def quarantine_by_machine(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rejected raw rows per machine id and first failing rule, to find the senders of bad data.

    Machine ids are compared exactly; rows without an id form one group (rule 1).
    """
    counts = (
        validate_events(raw, rules)
        .filter(~F.col("is_valid"))
        .groupBy("machine_id", F.col("failed_rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    # The rule table has six rows.
    return (
        counts.join(F.broadcast(_rules_table(raw.sparkSession)), "rule", "inner")
        .select("machine_id", "rule", "rule_name", "rejected_rows")
        .orderBy(F.col("machine_id").asc_nulls_first(), "rule")
    )


def quarantine_rows(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Invalid raw rows, unchanged, tagged with the first rule they fail."""
    return validate_events(raw, rules).filter(~F.col("is_valid")).drop("is_valid")


def inject_faults(
    rows: DataFrame,
    rate: float = DEFAULT_FAULT_RATE,
    seed: int = 42,
    kind: str | None = None,
    key: tuple[str, ...] | None = None,
) -> DataFrame:
    """Damage exactly one field in a seeded share of rows and label it in ``fault``.

    Whether a row is damaged, and how, is a hash of its ``key`` columns (all
    columns by default) and the seed, not a random draw: equal rows are
    treated alike and a retried task gives the same answer. With ``kind``
    unset each damaged row gets one of the six kinds with equal chance.
    """
    if kind is not None and kind not in FAULT_KINDS:
        raise ValueError(f"unknown fault kind {kind!r}; expected one of {FAULT_KINDS}")
    cols = [F.col(c) for c in (key or rows.columns)]
    buckets = 1 << 30
    share = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets)) / F.lit(float(buckets))
    if rate <= 0:
        hit = F.lit(False)
    elif rate >= 1:
        hit = F.lit(True)
    else:
        hit = share < F.lit(float(rate))
    if kind is None:
        pick = F.pmod(F.xxhash64(F.lit(seed + 1), *cols), F.lit(len(FAULT_KINDS)))
        chosen = F.element_at(F.array(*[F.lit(k) for k in FAULT_KINDS]), (pick + 1).cast("int"))
    else:
        chosen = F.lit(kind)
    fault = F.when(hit, chosen).otherwise(F.lit(None).cast("string"))
    staged = rows.withColumn("fault", fault)
    damage = {
        "machine_id": ("null_machine_id", F.lit(None).cast("string")),
        "temperature": ("high_temperature", F.lit(999.0)),
        "status": ("invalid_status", F.lit("melting")),
        "timestamp": ("bad_timestamp", F.lit("abc")),
        "humidity": ("high_humidity", F.lit(150.0)),
        "vibration": ("high_vibration", F.lit(75.0)),
    }
    return staged.withColumns(
        {
            col: F.when(F.col("fault") == name, value).otherwise(F.col(col))
            for col, (name, value) in damage.items()
        }
    )


# The rule each fault kind should break first, reported for kinds without rows.
FAULT_FIRST_RULE = {
    "null_machine_id": 1,
    "high_temperature": 2,
    "high_humidity": 3,
    "high_vibration": 4,
    "invalid_status": 5,
    "bad_timestamp": 6,
}


def fault_detection_summary(damaged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per fault kind: rows damaged, rows the rules reject, and the first rule they fail.

    All six kinds appear, with zero counts when a kind was never drawn.
    ``untouched_invalid`` is not part of the output; callers check it with
    :func:`untouched_invalid_rows`.
    """
    judged = validate_events(damaged, rules).select("fault", F.col("is_valid").alias("ok"), "failed_rule")
    counts = (
        judged.filter(F.col("fault").isNotNull())
        .groupBy("fault")
        .agg(
            F.count(F.lit(1)).alias("injected_rows"),
            F.count_if(~F.col("ok")).alias("rejected_rows"),
            F.min("failed_rule").alias("broken"),
        )
    )
    kinds = damaged.sparkSession.createDataFrame(
        list(FAULT_FIRST_RULE.items()), "fault string, first_rule int"
    )
    # At most six rows on each side.
    return (
        kinds.join(F.broadcast(counts), "fault", "left")
        .select(
            "fault",
            F.coalesce("injected_rows", F.lit(0)).cast("long").alias("injected_rows"),
            F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
            F.coalesce("broken", "first_rule").cast("int").alias("first_rule"),
        )
        .orderBy("first_rule")
    )


def untouched_invalid_rows(damaged: DataFrame, rules: Rules = Rules()) -> int:
    """Rows left undamaged that the rules nevertheless reject; 0 for valid input."""
    return validate_events(damaged, rules).filter(F.col("fault").isNull() & ~F.col("is_valid")).count()
