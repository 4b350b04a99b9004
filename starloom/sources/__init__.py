"""Sources and sinks: stored tables and landed CSV order files."""
