"""DataFrame operators: parsers, windows, watermarks, ordered scans, keyed state, layout."""
