"""Sources and sinks: input directories, CSV files, fetched web pages and warehouse tables."""
