"""Sinks: labelled text, the SQL table upsert, the key-value hash and the output topic."""
