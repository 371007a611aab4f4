"""Reports on players, salaries and injuries, computed directly from the raw tables.

Each report is a DataFrame transformation with a ``(spark, data_dir)`` wrapper that runs it on an
input directory.
"""
