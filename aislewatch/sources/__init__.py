"""Readers of the retail tables (with declared schemas) and sinks that replace tables whole."""
