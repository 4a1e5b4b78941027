"""Data sources and sinks: dataset directories, the reporting API, relational databases and CSV."""
