"""payguard: payment-risk and business analytics on Apache Spark.

Batch and streaming jobs that turn payment, card, marketing, support and
credit tables into fraud decisions, model evaluations and monthly marts.
Every operator is a DataFrame -> DataFrame function, so the same code runs on
a laptop session and on a cluster.
"""

__all__ = ["session"]
