"""Runnable jobs: each takes a session and the folder holding the staging
feeds, runs one piece of warehouse work and returns its result DataFrame."""
