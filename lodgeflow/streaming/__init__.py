"""Structured Streaming front ends: staging feeds read as streams, each
micro-batch applied to the warehouse with the same batch operators."""
