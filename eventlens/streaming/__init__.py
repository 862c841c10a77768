"""Incremental ingestion of landed JSON-lines files and aggregates kept up to date as they land.

Every stream runs with a checkpoint below the shared folder, so a stop or a
lost executor is followed by a restart that neither loses nor repeats a file.
"""
