"""Readers: raw text log folders and line tables into typed DataFrames."""
