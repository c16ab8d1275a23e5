"""Finance, gaming and sales reporting jobs for Apache Spark."""

__version__ = "0.2.0"
