"""Readers and writers: input tables, JSON-lines files and model tables."""
from eventlens.sources.models import publish_view, write_table
from eventlens.sources.named import read_model, rebuild_of
from eventlens.sources.tables import (
    event_catalog,
    event_lines,
    read_table,
    tracked_events,
)

__all__ = [
    "event_catalog",
    "event_lines",
    "publish_view",
    "read_model",
    "read_table",
    "rebuild_of",
    "tracked_events",
    "write_table",
]
