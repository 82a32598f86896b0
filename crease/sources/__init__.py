"""Reading raw tables, landing bronze files and storing layered tables."""
