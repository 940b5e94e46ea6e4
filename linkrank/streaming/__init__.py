"""Structured Streaming jobs that update rankings, degrees and alerts as files arrive."""
