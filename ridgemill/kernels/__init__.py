"""Vectorised helpers that tasks apply to one bounded batch or tile at a time."""
