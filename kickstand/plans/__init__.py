"""Batch jobs and reports, one package per domain.

Each package contains DataFrame transformations and warehouse jobs. Its `queries` module runs them
against a data directory through functions that take `(spark, data_dir)`.
"""
