"""Logical plans of the warehouse: silver and gold models, analyses and the
jobs that read staging feeds, run a plan and write its tables."""
