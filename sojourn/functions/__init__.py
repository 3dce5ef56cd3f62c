"""Native column expressions for conditions, date arithmetic and strings. No Python UDFs."""
