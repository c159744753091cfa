"""Bulk operations to read, update and reprice cart headers, cart lines and the discount ledger."""
