"""A basketball statistics warehouse on Spark: from fetched web pages to reporting marts."""
