"""Data sources and sinks: directories, tables, topics and relational databases."""
