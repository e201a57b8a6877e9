"""sources of valuelens."""
