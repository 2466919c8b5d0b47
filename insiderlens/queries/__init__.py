"""Entry points that run each job and report as `query(spark, data_dir)` on an input snapshot.

A job that writes gets an isolated trial warehouse seeded from the snapshot's tables, so it can run
on real data with all its side effects without modifying the snapshot.

The `*_sql` modules compute the same results in DuckDB SQL as an independent check.
"""
