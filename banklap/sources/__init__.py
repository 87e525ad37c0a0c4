"""Sources and sinks: table scans, archived pages, forecasts, history and ledger files."""
