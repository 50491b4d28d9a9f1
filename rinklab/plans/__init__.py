"""End-to-end jobs composed from the operators: features, expected goals, reports, maps."""
