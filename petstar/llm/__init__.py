"""Corpus preparation for language-model training: filtering, deduplication, redaction, encoding, sharding."""
