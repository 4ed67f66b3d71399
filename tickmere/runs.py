"""Metadata and arguments for a single run of the update job."""

from __future__ import annotations

import json
from dataclasses import asdict, astuple, dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickmere.functions.dates import validate_interval, parse_date_argument
from tickmere.schemas import TABLE_SCHEMAS
from tickmere.sources.tables import small_table

DEFAULT_RUN_INTERVAL = "1mo"


@dataclass(frozen=True)
class Run:
    """A row of ``update_runs``. Dates are month/day/year; a missing one is the run's own day."""

    run_id: int
    started_at: datetime
    start_over: bool = False
    start_date: str | None = None
    end_date: str | None = None
    price_interval: str | None = None

    @property
    def interval(self) -> str:
        return self.price_interval or DEFAULT_RUN_INTERVAL

    def day_range(self) -> tuple[date, date] | None:
        """Return the start and end dates of the prices to fetch, or None if either cannot be parsed."""
        try:
            start, end = (
                (
                    self.started_at.date()
                    if date_str is None
                    else parse_date_argument(date_str)
                )
                for date_str in (self.start_date, self.end_date)
            )
        except ValueError:
            return None
        return start, end

    @property
    def order(self) -> tuple[datetime, int]:
        """Sort key for runs. Run IDs alone are not necessarily chronological."""
        return self.started_at, self.run_id

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the run as a single-row DataFrame with the ``update_runs`` schema."""
        return small_table(spark, [astuple(self)], TABLE_SCHEMAS["update_runs"])

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "started_at": self.started_at.isoformat()})

    @classmethod
    def from_json(cls, text: str) -> Run:
        fields = json.loads(text)
        return cls(
            **{**fields, "started_at": datetime.fromisoformat(fields["started_at"])}
        )


def new_run(
    start_date: str | None = None,
    end_date: str | None = None,
    interval: str = DEFAULT_RUN_INTERVAL,
    start_over: bool = False,
) -> Run:
    """Create a run starting now, with a timestamp-based ID. Raises ValueError for an invalid date or interval."""
    now = datetime.now(timezone.utc)
    run = Run(
        int(now.timestamp() * 1e6),
        now.replace(tzinfo=None),
        start_over,
        start_date,
        end_date,
        interval,
    )
    validate_interval(interval)
    if run.day_range() is None:
        raise ValueError(
            f"dates must be month/day/year, not {start_date!r} and {end_date!r}"
        )
    return run


def collect_sorted_runs(runs: DataFrame) -> list[Run]:
    """Collect ``update_runs`` to the driver, oldest first. It has one row per run, regardless of lake size."""
    return sorted(
        (Run(**row.asDict()) for row in runs.collect()), key=lambda run: run.order
    )
