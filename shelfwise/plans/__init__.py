"""Runnable jobs: each reads a tables folder and returns its result DataFrame."""
