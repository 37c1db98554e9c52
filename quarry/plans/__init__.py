"""Ready-made jobs over the shop tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables it needs from
``data_dir`` (one Parquet file per table, named after the table) and returns its result
without collecting it. Jobs with an exact answer carry a SQL text of the expected result for DuckDB over
the same tables, registered as views under their table names; the tests compare both.
"""
