"""Readers and writers: tables, text and CSV files, the history store, message topics."""
