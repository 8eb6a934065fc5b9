"""End-to-end jobs that take paths, validate their inputs, and never overwrite or partially write an output."""
