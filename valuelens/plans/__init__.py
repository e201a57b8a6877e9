"""plans of valuelens."""
