"""Readers and writers for files, the billing database, export records and stored tables."""
