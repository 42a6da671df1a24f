"""Validity rules, thresholds and the on-disk layout of the layers.

Every constant the pipeline uses is a parameter with a default here, so a
site can tighten a bound or rename a folder without touching a transform.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

# Statuses a machine may report, compared after lower-casing (no trimming).
VALID_STATUSES = ("running", "idle", "error")

# Fault kinds that inject_faults can apply, in index order, with the field
# each one damages and the value it writes.
FAULT_KINDS = (
    "null_machine_id",
    "high_temperature",
    "invalid_status",
    "bad_timestamp",
    "high_humidity",
    "high_vibration",
)


@dataclass(frozen=True)
class Rules:
    """The six validity rules of a silver reading, checked in this order.

    1 machine_id is present (the empty string passes);
    2 to 4 each measure lies in its closed range (null and NaN fail);
    5 the lower-cased status is one of ``statuses``;
    6 the timestamp text parses.

    ``max_ahead``, for example ``"2 minutes"``, also keeps readings out of silver
    that are dated so much later than they were ingested. One such reading
    would move the gold stream's watermark and close the windows of all machines.
    """

    temperature: tuple[float, float] = (-20.0, 150.0)
    humidity: tuple[float, float] = (0.0, 100.0)
    vibration: tuple[float, float] = (0.0, 50.0)
    statuses: tuple[str, ...] = VALID_STATUSES
    max_ahead: str | None = None


# The rule numbers and the field each one checks.
RULE_NAMES = {
    1: "machine_id",
    2: "temperature",
    3: "humidity",
    4: "vibration",
    5: "status",
    6: "timestamp",
}


@dataclass(frozen=True)
class GoldSettings:
    """Window size, watermark delay and the overheating threshold of gold."""

    window: str = "1 minute"
    watermark: str = "2 minutes"
    overheat_threshold: float = 85.0


# Thresholds of the exploration helpers.
HOT_FILTER_THRESHOLD = 70.0
HOT_FLAG_THRESHOLD = 75.0
DEFAULT_FAULT_RATE = 0.05


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline deployment under a single root.

    Tables and checkpoints live side by side; each table has exactly one
    writer, and each streaming query its own checkpoint. What is derived from
    bronze can be built anew beside the tables in use, as another ``version``.
    """

    root: str
    landing_layouts: tuple[tuple[str, bool], ...] = field(
        default=(("single", True), ("lines", False))
    )
    version: str = ""

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _derived(self, *parts: str) -> str:
        return self._p("versions", self.version, *parts) if self.version else self._p(*parts)

    @property
    def landing(self) -> str:
        return self._p("landing")

    def landing_dir(self, name: str) -> str:
        return os.path.join(self.landing, name)

    @property
    def landing_log(self) -> str:
        return self._p("checkpoints", "landing_files")

    @property
    def bronze(self) -> str:
        return self._p("tables", "bronze_events")

    @property
    def silver(self) -> str:
        return self._derived("tables", "silver_events")

    @property
    def gold(self) -> str:
        return self._derived("tables", "gold_machine_metrics")

    @property
    def runs(self) -> str:
        return self._p("tables", "pipeline_runs")

    @property
    def alerts(self) -> str:
        return self._derived("tables", "machine_alerts")

    @property
    def reports(self) -> str:
        return self._p("reports")

    @property
    def quarantine(self) -> str:
        return self._derived("tables", "quarantine_events")

    @property
    def unique(self) -> str:
        return self._derived("tables", "unique_readings")

    @property
    def version_log(self) -> str:
        return self._p("tables", "versions")

    @property
    def live_gold(self) -> str:
        return self._derived("tables", "live_machine_metrics")

    def checkpoint(self, name: str) -> str:
        return self._p("checkpoints", name) if name == "bronze" else self._derived("checkpoints", name)
