"""Streaming jobs that update tables incrementally, as an alternative to the nightly rebuild.

Every job takes a `location` for its tables and checkpoint, and resumes from it after a restart
without losing or duplicating rows. Records can arrive months late and must still be included, so
no job sets a watermark: state is retained for all the fiscal years that a job covers.
"""
