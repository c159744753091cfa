"""Structured Streaming jobs that keep tables up to date, regardless of the order in which input arrives."""
