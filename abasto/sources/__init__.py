"""Read the business tables and publish changes to them as atomic versions."""
