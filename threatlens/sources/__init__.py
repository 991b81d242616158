"""Data sources and sinks: input tables, topics, persisted outputs and scratch space."""
