"""Data quality checks on staged rows before they are loaded."""
