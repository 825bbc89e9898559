"""Structured Streaming versions of the jobs, independent of batch boundaries and restarts.

No stream uses a watermark: each either determines lateness per series or accepts all late data.
"""
