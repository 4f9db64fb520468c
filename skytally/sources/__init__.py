"""Sources and sinks: stored tables, export files, location lists, document dumps and the weather API."""
