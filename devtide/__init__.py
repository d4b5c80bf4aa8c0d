"""Developer-activity analytics on Apache Spark: Q&A feeds, code-hosting profiles, logs and maps."""
