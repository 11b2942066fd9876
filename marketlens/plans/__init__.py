"""Jobs over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw Parquet
tables (``listing_pages``, ``quote_requests``, ``quote_bars``,
``ticker_sets``, ``compare_requests``) and returns a DataFrame.  Jobs that
store tables write them under the session's shared work folder.
"""
