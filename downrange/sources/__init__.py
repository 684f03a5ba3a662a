"""Data sources and sinks: tables, feeds, endpoints, landed files and the store."""
