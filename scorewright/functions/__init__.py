"""Scalar column expressions: event-line parsing and time helpers."""
