"""Job registry. Each job takes a SparkSession followed by its paths and options, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import (
    archive,
    banking,
    catalog,
    gaming,
    laboratory,
    metrics,
    receivables,
    revenue,
    sales,
    streaming,
)

PACKAGES = (
    banking,
    revenue,
    receivables,
    laboratory,
    archive,
    gaming,
    sales,
    metrics,
    catalog,
    streaming,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the domain packages, keyed by name."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }
