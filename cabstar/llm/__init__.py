"""Operators that prepare text, web pages and conversations as training data."""
