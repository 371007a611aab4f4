"""The bronze layer: loads that store raw source rows unchanged, and reports on those loads."""
