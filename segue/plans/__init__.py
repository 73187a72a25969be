"""Utilities for balanced, fault-tolerant query plans at any data size and skew."""
