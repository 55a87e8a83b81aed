"""Sentinelle: operational log analytics and request-risk scoring on Spark.

The package loads and types a web agency's operational logs (requests, errors,
activity, invoices, expenses and user accounts), correlates them by user and by
time, builds text and categorical features, fits a Bayesian neural Poisson model
of daily error counts and scores whole tables of requests with it.  Every step is
a DataFrame job, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
