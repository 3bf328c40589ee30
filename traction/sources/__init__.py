"""Readers and writers: declared tables, tolerant CSV exports, JSON documents, small files."""
