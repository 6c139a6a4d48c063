"""Sources and sinks: table readers, raw CSV exports and report writers."""
