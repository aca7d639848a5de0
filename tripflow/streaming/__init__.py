"""Structured Streaming over trip message topics: decoding with a
quarantine, event-time windows with watermarks, keyed upsert sinks, and
sessions. Every operator here accepts a batch or a streaming DataFrame."""
