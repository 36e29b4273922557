"""ledgerline: a weekly sales load, summary and publish job on Spark DataFrames.

The library cleans delivered sale batches, inserts unseen keys into a fact table,
appends timestamped region-by-product summaries to a history table and publishes
them to a warehouse table. Every step is a DataFrame plan; the caller owns the
SparkSession and names the table locations.
"""

__version__ = "0.1.0"
