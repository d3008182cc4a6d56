"""marketlake: a daily US stock-market warehouse built as Spark DataFrame jobs.

The package cleans company listings and market metadata into five master
tables, loads daily price bars and news sentiment into a dimensional warehouse
of four dimensions and three facts, and reports on companies, trading and news.
Every step is a DataFrame plan; tables live as Parquet under a store folder.
"""

__version__ = "0.1.0"
