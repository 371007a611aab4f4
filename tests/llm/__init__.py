"""Tests for the corpus operators. All texts and pages that they build are synthetic."""
