"""Structured Streaming jobs that keep the store and its reports current as files land."""
