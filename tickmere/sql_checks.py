"""What the jobs return, stated a second time in plain SQL for DuckDB, so that tests can compare the two.

A job's statement is the file ``JOB.sql`` beside its module. It reads the input tables by name and may
use the terms of ``shared_terms.sql``. No job runs any of this.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def build_check_sql(job: Callable) -> str | None:
    """The complete statement for a job with its default options, or None if SQL cannot state its result."""
    statement = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_ctes(statement.read_text(encoding="utf-8"))
        if statement.exists()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """A statement that may use the shared terms, made complete."""
    terms = Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    return f"{terms}SELECT * FROM (\n{statement})"
