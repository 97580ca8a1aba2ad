"""Distributed gradient-boosted quantile regression, cross-validation and feature importance."""
