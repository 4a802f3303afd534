"""Structured Streaming jobs. Each processes all available data, stops, and resumes from its checkpoint on rerun."""
