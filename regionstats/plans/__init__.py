"""End-to-end jobs that turn the raw tables into map tables.

Every job is a plain function of DataFrames and parameters. Each module also
has ``*_from_tables(spark, tables_dir)`` functions that read the input tables
of a folder and run the job with its standard parameters.
"""
