"""Entry points that run each job against a folder of `NAME.parquet` tables.

Each plan takes `(spark, data_dir)` and returns a DataFrame. The input folder is never modified;
plans write to a new scratch folder. Each module has a companion `MODULE_sql` with equivalent
DuckDB queries, which the tests use as reference results.
"""
