"""Sources and sinks: landing extracts, raw CSV lines, versioned tables and JDBC."""
