"""Structured Streaming jobs with checkpointed state: the current link table,
current entity profiles, and case export rows from arriving approvals."""
