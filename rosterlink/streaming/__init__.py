"""Streaming jobs that update tables incrementally as staging files arrive.

Each job processes the available files, at most ``files_per_batch`` per micro-batch, and returns its
table. If ``poll_every`` sets a trigger interval, such as ``5 minutes``, it keeps running instead.
Restarting with the same ``output_dir`` resumes from the checkpoint after success or failure.
"""
