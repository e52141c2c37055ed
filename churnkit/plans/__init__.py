"""Runnable queries and jobs: each takes a session and the folder holding the tables."""
