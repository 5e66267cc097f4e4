"""Schema definitions and I/O for tables, small files and incrementally maintained tables."""
