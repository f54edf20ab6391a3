"""Batch pipelines: warehouse loads, reports and data-quality checks."""
