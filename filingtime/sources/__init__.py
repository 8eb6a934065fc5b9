"""I/O for validated tables, ZIP archives, logs, bundles and the release store."""
