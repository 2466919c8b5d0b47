"""Batch jobs. Each composes operators, writes to the warehouse and is safe to rerun."""
