"""Table operations: melt, filters, usage, registry, quality, time series, approximations."""
