"""eventlens: product analytics over user-event logs, built on Spark DataFrames.

The library turns JSON-lines product events into a star schema (staged events,
keyed events, event-type and user dimensions, a monthly-partitioned fact table),
checks the declared keys, and answers retention, funnel, attribution and
event-pair questions. Every operator is a DataFrame -> DataFrame function made of
Spark built-ins, written so that one very busy user cannot pin a job to one task.

Subpackages:
    functions  -- Column-level helpers (JSON fields, surrogate keys, rounding, UTC days).
    sources    -- table readers, JSON-lines files, model tables.
    operators  -- the relational building blocks and analyses.
    plans      -- one function per named job, taking (spark, data_dir).
    streaming  -- incremental file ingestion and streamed aggregates.
"""

__version__ = "0.1.0"
