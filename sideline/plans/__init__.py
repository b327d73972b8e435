"""Composed jobs: the shared game pipeline, reports and exports."""
