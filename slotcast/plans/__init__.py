"""Warehouse jobs composed from the operators: feature tables, forecasts and reports."""
