"""Readers, landing, sinks, catalog registration and exports."""
