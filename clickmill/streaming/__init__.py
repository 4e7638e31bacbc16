"""Streaming jobs. Each stores its output and checkpoint in one directory and resumes from it.

No job sets a watermark, because impressions can arrive days late and none may be dropped.
"""
