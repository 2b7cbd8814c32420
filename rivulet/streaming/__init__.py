"""Structured Streaming forms: replay, windowed counts, top-N, keyed state machines and counters."""
