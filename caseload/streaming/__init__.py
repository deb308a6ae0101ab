"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark: messages can arrive months late and none may be dropped. Each job's result
is independent of arrival order, batch size, duplicate deliveries and restarts. Output is plain
Parquet, readable by any tool at the target path.
"""
