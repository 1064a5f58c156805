"""Data I/O: declared schemas, CSV extracts, persisted tables and report sinks."""
