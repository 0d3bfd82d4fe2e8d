"""Ready-to-run reports and jobs, each a function of a session and a folder of input tables.

A query that stores tables does so in a fresh warehouse in the session's shared scratch folder. Beside each module, a
``*_sql`` module states the same results in DuckDB's SQL, and the tests compare the two.
"""
