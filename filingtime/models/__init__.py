"""Models that prioritize evidence collection. Their predictions are never written to a release."""
