"""Readers and writers for inputs, tables and submissions."""
