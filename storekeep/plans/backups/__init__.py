"""Jobs that analyze file listings of dated backup folders."""
