"""DataFrame -> DataFrame operators, grouped by the report family they serve."""
