"""Column-level building blocks: name resolution, allow-lists and scalar expressions."""
