"""Data sources and sinks: table definitions, input readers and the warehouse."""
