"""Tests for the corpus operators. All texts, pages and labels built here are synthetic."""
