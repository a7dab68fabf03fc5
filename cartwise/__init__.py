"""cartwise: retail data quality and sales analytics on Spark.

The library reads raw retail feeds (shopper records, two product catalogues and
the cart-line file), types them by explicit reading rules, normalises them into
four model tables (CLIENT, PRODUIT, PANIER, LIGNE_PANIER), runs a graded quality
suite that gates publication, and answers sales questions over the model.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees one
plan per job and prunes columns and pushes filters to the Parquet scans.
"""

__version__ = "0.1.0"
