"""Company fundamentals, equity screens and cash-flow valuation on Apache Spark."""

__version__ = "0.1.0"
