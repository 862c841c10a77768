"""Relational building blocks and analyses over event logs.

Conventions: an event log ``ev`` has at least ``event``, ``occurred_at``,
``user_id`` and ``tool_id``. Time windows are given in microseconds relative to
an anchor time; day and hour buckets are UTC.
"""
