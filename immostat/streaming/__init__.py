"""Continuous landing of archives with Structured Streaming."""
