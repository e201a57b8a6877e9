"""functions of valuelens."""
