"""Data sources and sinks: input tables, the store, and shared scratch space."""
