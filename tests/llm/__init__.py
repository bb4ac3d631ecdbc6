"""Tests for the text operators. All texts, chat turns, names and credentials are synthetic."""
