"""DataFrame operators: joins, listings, summaries, audits and request-applying writes."""
