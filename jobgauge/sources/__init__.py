"""Readers for landed feeds and the Parquet tables that the jobs maintain."""
