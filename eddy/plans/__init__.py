"""End-to-end jobs. Each job is a function ``job(spark, folder) -> DataFrame``
that reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``)
and returns its result lazily. Where a job's result can be stated in SQL, the
module beside it carries that SQL as a constant named for what it computes;
the tests run it on DuckDB over the same tables and compare."""
