"""Jobs that maintain the data dictionary and trace the lineage recorded in it."""
