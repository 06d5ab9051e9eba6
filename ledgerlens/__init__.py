"""ledgerlens: bank transaction-monitoring analytics on Spark.

Anti-money-laundering rules, behaviour profiles, daily and monthly summaries,
a star-schema warehouse load, operational reports, transfer admission and
data-quality checks, all expressed as DataFrame plans over whole tables and
as Structured Streaming jobs over the transaction feed.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
