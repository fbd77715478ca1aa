"""Jobs that process the catalogs of the source database, the warehouse and the serving database."""
