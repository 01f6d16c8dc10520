"""Cleaning, the rules that decide which rows the warehouse accepts, and reports on broken rules."""
