"""Readers for edge files and tables, and safe table writers for any Hadoop file system."""
