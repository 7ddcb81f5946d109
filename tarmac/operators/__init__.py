"""Table-level operators: projections, joins, aggregations, sketches, graph search, models."""
