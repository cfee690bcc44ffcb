"""Named query plans over a folder of tables.

Each plan is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet`` each) and returns a lazy
DataFrame. Where a plan's result can be stated in SQL, the module carries that
statement as a constant (``*_SQL``) over views named after the tables; the
tests run it in DuckDB and compare.
"""
