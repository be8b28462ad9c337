"""Sources and sinks: typed table reads, raw export landing, table writes."""
