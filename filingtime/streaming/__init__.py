"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes a landing directory and an output directory, which also holds its checkpoint. It processes
all available files and returns. The next run, whether scheduled or after a crash, resumes from the
checkpoint. No job uses a watermark, so evidence that arrives weeks late is still processed.
"""
