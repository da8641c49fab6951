"""Schemas, readers, output tables and scratch storage."""
