"""Column expressions: number syntax, text keys, release gates and percentage text."""
