"""Promotion eligibility, line-level benefits, advertising and maintenance."""
