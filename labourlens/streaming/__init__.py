"""Incremental maintenance while page files land: streams and batch upserts."""
