"""End-to-end jobs that take input and output directories and can be rerun after an interruption."""
