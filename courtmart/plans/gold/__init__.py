"""The reporting marts and their incremental refresh."""
