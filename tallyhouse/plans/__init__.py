"""Materialized tables: storage layout, publishing and refresh."""
