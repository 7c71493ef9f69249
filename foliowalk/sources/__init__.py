"""Readers and writers for input tables, quote directories, constituent lists, price CSVs and value lines."""
