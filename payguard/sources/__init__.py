"""Readers for the raw tables: Parquet facts, JSON request bodies and text exports."""
