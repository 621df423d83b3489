"""Incremental maintenance of clean tables, marts and dimensions from new bronze loads."""
