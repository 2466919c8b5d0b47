"""Row-by-row reference implementations of the queries that cannot be expressed in SQL.

They share no logic with the library. Each function takes the snapshot's tables as lists of dicts
and returns the expected rows, as tuples, for the query of the same name.
"""
