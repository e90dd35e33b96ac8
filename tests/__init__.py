"""Tests for rosterlink. All names, ids and contact details are synthetic."""
