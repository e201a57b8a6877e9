"""streaming of valuelens."""
