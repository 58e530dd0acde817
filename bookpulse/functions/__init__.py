"""Column-level building blocks: expressions reused by the operators."""
