"""Structured Streaming jobs. Each commits one version per micro-batch and resumes on restart."""
