"""Structured Streaming pipelines for the ride-event stream."""
