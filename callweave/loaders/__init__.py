"""Idempotent load steps that write to the warehouse. Rerunning a step creates no duplicates."""
