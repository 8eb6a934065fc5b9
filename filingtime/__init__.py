"""Spark jobs that correct the acceptance timestamps of regulatory filings.

The source mixes UTC and New York wall-clock times and suffixes both with ``Z``. This package extracts
the filings, resolves each timestamp from evidence, records its provenance, and audits and publishes
the result.
"""

__version__ = "0.1.0"
