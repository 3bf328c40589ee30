"""DataFrame-to-DataFrame operators: rollups, flags, funnels, journeys, retention, metrics, lookups."""
