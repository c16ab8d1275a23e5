"""Exports of reporting catalog metadata."""

from tallyhouse.catalog.exports import catalog_dimensions_export, favorites_export

__all__ = [
    "catalog_dimensions_export",
    "favorites_export",
]
