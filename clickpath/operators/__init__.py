"""DataFrame-to-DataFrame operators: cleaning, counting, enrichment, sessions, sketches and trends."""
