"""Ready-made jobs: each reads a folder of tables and runs one operator with its defaults.

A job is a function ``(spark, root) -> DataFrame`` where ``root`` is the folder that
holds the tables as ``<name>.parquet``. Constants named ``*_SQL`` state the same
result in plain SQL over views named like the tables; the test suite checks each job
against its statement.
"""
