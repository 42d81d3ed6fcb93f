"""Schema definitions and I/O for tables and landing files."""
