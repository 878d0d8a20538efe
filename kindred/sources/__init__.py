"""Sources and sinks: warehouse tables, delimited text, output tables and JSON reports."""
