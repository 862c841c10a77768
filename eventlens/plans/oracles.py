"""Reference SQL (DuckDB dialect) stating what each job returns, kept beside the jobs.

Each ``sql/<job>.sql`` file reads the input tables by name (tracked_events,
event_lines, event_catalog) and returns the job's rows. The statements are
deliberately naive (plain joins, row numbering) and serve as tests.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=1)
def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every file in the ``sql`` folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
