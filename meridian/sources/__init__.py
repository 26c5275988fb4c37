"""Sources and sinks: declared-schema table reads, JDBC and versioned file tables."""
