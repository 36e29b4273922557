"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters. ``jobs`` applies them to a folder of tables.
"""
