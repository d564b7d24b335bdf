"""Micro-batch runner and the streaming jobs built on it."""
