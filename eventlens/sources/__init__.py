"""Readers and writers: tables, text lines, CSV, message topics, databases and key-value stores."""
