"""Credit early warning on Spark: features, risk models, scoring and transaction monitoring."""

__version__ = "0.1.0"
