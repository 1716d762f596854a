"""spendlake: credit-card statement analytics on Spark.

Cleans Brazilian credit-card statement lines (mixed encodings, Brazilian or US
number notation, dirty text), loads them into a Parquet star schema, and
computes spending reports, dashboard datasets and data-quality checks as
lazy DataFrame transformations.
"""

__all__ = ["constants", "schemas", "session"]
