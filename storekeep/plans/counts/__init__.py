"""Jobs that monitor table row counts and sizes."""
