"""Spark data source for WARC web archives (ISO 28500), with helpers for storing web pages."""
