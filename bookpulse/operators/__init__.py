"""DataFrame -> DataFrame operators: cleaning, validation, joins, summaries, text, models."""
