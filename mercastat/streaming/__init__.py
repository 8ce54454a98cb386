"""Result tables maintained by Structured Streaming.

These monitors must accept arbitrarily late data and deduplicate across the entire stream, so they set no watermark.
Aggregation state is bounded by the number of calendar periods. Deduplication state grows with the stream; it is
partitioned by id across executors, and the recommended session config uses the RocksDB state store.
"""
