"""Library test suite. Tests that need sample data locate it through ``TEST_DATA_DIR``."""
