"""Table readers with declared schemas, and the sinks jobs write to."""
