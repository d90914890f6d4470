"""Idempotent sinks: writing the same batch twice does not create duplicates."""
