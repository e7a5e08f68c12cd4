"""Readers, declared schemas and loaders of the input tables."""
