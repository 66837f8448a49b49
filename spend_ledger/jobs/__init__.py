"""Jobs that modify stored data. Each publishes all of its outputs in a single atomic commit."""
