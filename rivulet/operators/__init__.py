"""DataFrame operators: windows, skew-safe ordered scans, joins, patterns, routing and folds."""
