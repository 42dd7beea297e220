"""Batch jobs that populate the bronze, silver and gold tables of a warehouse."""
