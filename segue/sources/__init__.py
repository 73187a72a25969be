"""Readers and writers for Parquet inputs, incoming CSV files and versioned output tables."""
