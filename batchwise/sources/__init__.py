"""Readers for the landing feed, the target registry and the storage metadata."""
