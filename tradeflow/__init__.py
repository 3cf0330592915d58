"""tradeflow: a Spark-native warehouse and analytics engine for customs
export records.

Raw delimited source lines are scanned by field position, deduplicated,
trimmed, validated and typed into curated item and package tables; invalid
rows are kept aside with their original text. Analytic questions (daily FOB
trends, weekly exporter rankings, weight per package) and data-quality
profiles are lazy DataFrames over those tables, built only from Spark's
built-in operators so they run the same on a laptop or a cluster.
"""

__version__ = "0.1.0"
