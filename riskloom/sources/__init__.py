"""Data sources and sinks: input tables, CSV drops, the data lake and scratch space."""
