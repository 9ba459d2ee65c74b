"""Readers for files, message streams, the raw zone and the named input tables."""
