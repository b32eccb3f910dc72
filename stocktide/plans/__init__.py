"""Batch jobs. Each job publishes its tables atomically and is safe to rerun."""
