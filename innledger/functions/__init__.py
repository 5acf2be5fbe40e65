"""Native column expressions (no Python UDFs) for money, dates, statuses, forms and validation."""
