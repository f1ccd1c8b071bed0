"""Inputs and stored state: table schemas, workbooks, databases and versioned tables."""
