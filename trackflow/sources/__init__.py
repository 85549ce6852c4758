"""Data I/O: schema definitions, file formats, persisted tables and the shared working directory."""
