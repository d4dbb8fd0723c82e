"""I/O for input tables, export files, the results warehouse and published files."""
