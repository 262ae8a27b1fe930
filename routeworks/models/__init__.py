"""Models trained on the master data and the run log.

Each model is trained without its held-out rows, saved, and reloaded for scoring.
"""
