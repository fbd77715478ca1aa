"""Jobs that process data already loaded into the warehouse."""
