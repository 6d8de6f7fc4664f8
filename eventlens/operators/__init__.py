"""DataFrame operators: scans, windows, rankings, joins, patterns, lateness, routing and user extensions."""
