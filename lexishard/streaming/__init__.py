"""Structured Streaming jobs that incrementally update vocabularies, samples, metrics and models."""
