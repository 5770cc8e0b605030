"""Scoring models that complement rule-based spike detection."""
