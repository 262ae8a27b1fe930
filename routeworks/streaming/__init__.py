"""Structured Streaming jobs.

These jobs set no watermark because rows can arrive weeks late and must still be processed. Output is
stored by batch id, so a restart replays at most one batch and overwrites that batch's output.
"""
