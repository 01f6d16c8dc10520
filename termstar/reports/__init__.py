"""Reports on enrolments and revenue."""
