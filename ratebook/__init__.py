"""ratebook: cloud price lists as Spark DataFrames.

Reads nested AWS offer documents and Azure rate cards, flattens them into
typed price catalogs, estimates yearly and reserved costs, compares vendors
against an infrastructure intake sheet, tracks prices across published
versions, and writes results to CSV, Parquet and JDBC tables.
"""

__version__ = "0.1.0"
