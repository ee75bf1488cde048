"""Readers and writers for input tables, collector files, result tables and scratch storage."""
