"""Crawl planning jobs: URL discovery, fetch results and missing pages."""
