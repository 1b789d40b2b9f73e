"""Readers and writers for delimited files, Parquet and JDBC tables, models and run artefacts."""
