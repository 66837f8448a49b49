"""Structured Streaming jobs. Each processes all available input, stops, and resumes from its checkpoint."""
