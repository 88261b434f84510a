"""Logical plans for the star schema: functions that build marts from staging and master tables.

No plan forces a broadcast. Spark broadcasts a join side only after checking its size and shuffles it
otherwise. In joins of detail rows, both sides come directly from a shuffle, which allows adaptive
query execution to split a skewed key across tasks.

Blank strings in a mart are normalized to null. The fiscal year is skipped because staging already
rejects blank years, and leaving it unchanged lets year filters be pushed down to the detail table scans.
"""
