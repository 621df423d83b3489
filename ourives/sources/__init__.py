"""Readers for bronze tables, landing folders and archives of landing files."""
