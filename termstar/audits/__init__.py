"""Audits that reconcile the star schema against payments received and the source data."""
