"""Exports of the stored tables for recipients who are not authorized to identify students."""
