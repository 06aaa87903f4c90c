"""Readers of the stored tables and of attempt CSV uploads."""
