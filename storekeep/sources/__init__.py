"""Data sources and sinks: files, the warehouse catalog, relational databases and the chat outbox."""
