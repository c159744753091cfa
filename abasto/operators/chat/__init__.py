"""Chat message processing: ingestion, intents, model output, questions, templates, hand-offs and reply rendering."""
