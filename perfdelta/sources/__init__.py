"""Data I/O: table schemas, catalog folders and raw file formats."""
