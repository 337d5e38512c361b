"""Data quality checks and analyses of the files, feeds, template and features.

Each report has a DataFrame transformation and an entry point that takes
``(spark, data_dir)`` and applies the transformation to a data directory.
"""
