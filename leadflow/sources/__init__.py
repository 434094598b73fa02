"""Data sources and sinks: table directories, raw files, CRM files and remote providers."""
