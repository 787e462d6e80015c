"""Structured Streaming jobs that update stored tables as files land in the input directories.

Every `start_*` function returns the running query. If `every` gives a trigger interval (such as
"1 minute"), the query keeps running; otherwise it processes the available data and stops. Progress
is checkpointed in the store, so a restarted job resumes where it left off.
"""
