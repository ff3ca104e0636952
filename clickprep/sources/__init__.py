"""Data sources and sinks: input files, databases and warehouse tables."""
