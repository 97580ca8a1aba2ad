"""Readers for slot tables and raw CSV exports, and writers for submissions and score files."""
