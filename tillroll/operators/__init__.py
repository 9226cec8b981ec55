"""Reusable multi-step building blocks shared by the jobs."""
