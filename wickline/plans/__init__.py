"""Batch jobs that keep stored tables up to date and can be rerun after an interruption."""
