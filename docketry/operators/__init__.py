"""DataFrame -> DataFrame operators: aggregation, history, joins, quality rules, redaction, reshaping."""
