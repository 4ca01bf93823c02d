"""League tables, form and audits of the stored results."""
