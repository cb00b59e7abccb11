"""Readers for the inputs of the jobs: Parquet tables, text files, CSV trips,
archived partitioned-log records and Avro container files."""
