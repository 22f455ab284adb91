"""Readers and writers: stored tables, raw text files and TSV exchange files."""
