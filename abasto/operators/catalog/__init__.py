"""Catalog operators for per-customer product availability, pricing and search."""
