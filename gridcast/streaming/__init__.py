"""Structured Streaming jobs: running monthly means, watermarked monthly closes,
restartable maintenance of a results table, feed ingestion and daily upserts."""
