"""Streaming jobs that incrementally update tables as responses arrive.

These jobs do not use watermarks, because pages can arrive days late and must still be processed.
Results are therefore independent of arrival order, micro-batch boundaries and duplicate rows.
"""
