"""Sources and sinks: raw feeds, landed CSV text, zip archives and stored tables."""
