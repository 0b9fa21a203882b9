"""Readers and writers for landed tables, storage layers, manual CSV files and JSON bodies."""
