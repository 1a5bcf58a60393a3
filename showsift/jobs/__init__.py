"""Batch jobs that read from storage, run the plans and write the results."""
