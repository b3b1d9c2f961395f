"""Readers and writers: raw tables, stored tables, landed files and the load service."""
