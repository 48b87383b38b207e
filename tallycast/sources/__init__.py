"""Readers and writers for input tables, CSV exports, persisted tables and scratch storage."""
