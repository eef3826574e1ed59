"""Readers for the lender's input tables, and versioned storage for job output."""
