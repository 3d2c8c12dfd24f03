"""Sources and sinks: NDJSON log segments, object listings, stored weekly
summaries and published report sections."""
