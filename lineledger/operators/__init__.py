"""DataFrame operators: cleaning, star schema, enrichment, measures and checks."""
