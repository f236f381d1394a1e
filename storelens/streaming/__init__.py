"""Incremental jobs over landed files, with checkpoints that survive restarts."""
