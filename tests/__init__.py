"""Tests of the warehouse library."""
