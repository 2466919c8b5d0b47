"""Data sources and sinks: input tables, the queue, stored tables and databases."""
