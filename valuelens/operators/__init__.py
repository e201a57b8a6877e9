"""operators of valuelens."""
