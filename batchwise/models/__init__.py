"""Learned value ranges for scoring newly landed rows."""
