"""Readers and writers for JSON exports, CSV history, store tables, reports and the archive."""
