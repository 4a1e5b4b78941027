"""Web archives (WARC, ISO 28500): build records from pages and make archives seekable."""
