"""DataFrame operators: ingest transforms, analyses, result shapers, store changes."""
