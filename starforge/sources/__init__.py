"""Readers for the raw inputs: given tables, text files, JSON log lines, song records, tickets."""
