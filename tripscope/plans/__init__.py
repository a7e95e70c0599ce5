"""End-to-end jobs over a folder of named tables, and the named-query catalogue."""
