"""DataFrame operators: windows, reports, keyed tables, lookups and documents."""
