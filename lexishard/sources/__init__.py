"""Readers and writers for tables, text files, metrics files and models."""
