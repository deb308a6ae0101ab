"""Data quality checks on the stored table and audits of data loss during loading."""
