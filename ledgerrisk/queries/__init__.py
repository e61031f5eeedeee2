"""Ready-made queries. Each takes a session and a raw folder, and returns a DataFrame.

Those that store something also take an ``output`` folder, and use a new one below the checkpoint folder
without it. Where a result is fully determined, the ``*_sql`` module beside the query states it a second
time, as plain DuckDB SQL, for the tests to compare with.
"""
