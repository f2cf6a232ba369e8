"""Domain-agnostic DataFrame operators: joins, aggregations, quantiles, model fitting and searches."""
