"""Readers: named input tables, file listings, and MAT and SQLite decoding on executors."""
