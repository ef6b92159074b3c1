"""Jobs and reports, grouped by subject.

Each module exposes two interfaces: functions over DataFrames or stores, for reuse in other jobs, and queries
that take ``(spark, data_dir)`` and read a directory of Parquet tables. Queries that can be expressed in SQL have
a ``.sql`` file of the same name next to the module, and the tests verify that both return the same result.
"""
