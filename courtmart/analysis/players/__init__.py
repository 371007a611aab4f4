"""Player reports: performance, entity resolution and teammate relationships."""
