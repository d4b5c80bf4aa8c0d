"""Readers and writers: tables, dumps, topics, file formats, databases and shared scratch space."""
