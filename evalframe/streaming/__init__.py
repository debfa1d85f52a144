"""Streaming queries that update results incrementally as the logs grow.

No stream uses a watermark, because rows can arrive days late and none may be dropped. Results are
independent of batching, arrival order and restarts.
"""
