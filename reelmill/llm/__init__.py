"""Prepare a text corpus for language model training: filter, deduplicate, redact, tokenize, pack and shard."""
