"""Structured Streaming jobs that incrementally update tables as lines and events arrive.

Each `start_` function takes a streaming DataFrame and an output directory, and returns the running
query. The checkpoint is stored in that directory, so restarting with the same one resumes the job.
Final table contents are independent of delivery order and micro-batch boundaries.
"""
