"""Structured Streaming layer jobs, run orchestration and watermark accounting."""
