"""Ingestion of landing files into the bronze layer, and pre-load audits of those files."""
