"""Query plans over the feeds: pricing, rate history, relations, validation, reports, result tables."""
