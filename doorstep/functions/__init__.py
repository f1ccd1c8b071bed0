"""Column expressions that clean and compare addresses."""
