"""Structured Streaming forms of the relay: forwarding, publishing, pane
counts kept current as the log grows, and windowed text files."""
