"""Catalog tables on Parquet: create, replace safely, append, replace dates, compact, log loads."""
