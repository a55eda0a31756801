"""Sources and sinks: table scans, landed pages, JSON documents, staging and reports."""
