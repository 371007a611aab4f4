"""Warehouse jobs, organized by layer.

Functions that take ``(spark, data_dir)`` run one job end to end: they read an input directory,
build the job's dependencies in a scratch warehouse and return the result.
"""
