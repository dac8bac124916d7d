"""Table readers, stream readers and sinks."""
