"""The star schema: typed dimensions, the fact table and referential integrity checks."""
