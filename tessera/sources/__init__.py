"""Readers, writers, schemas and catalog helpers."""
