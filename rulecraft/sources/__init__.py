"""Readers and writers: Parquet tables, text pastes, vocabularies, shards, catalogs."""
