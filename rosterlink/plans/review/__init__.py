"""Evaluation of a matching run: cost, match quality and worklists for manual review."""
