"""Weekly ingestion, marts and reports for learners' exercise attempts, on Apache Spark."""
