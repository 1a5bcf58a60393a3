"""Structured Streaming jobs that incrementally update warehouse tables from event logs."""
