"""Long-lived jobs on Structured Streaming: sources, watermarks, state and sinks."""
