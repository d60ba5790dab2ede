"""Reading and writing: input tables, uploaded CSV files, reports and saved models."""
