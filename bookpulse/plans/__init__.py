"""Composite jobs that chain operators and write the zones of the lake."""
