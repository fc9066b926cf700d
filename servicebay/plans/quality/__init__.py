"""Data quality: validation rules for every table, and the reports and audits built on them."""
