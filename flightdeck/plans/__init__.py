"""Jobs that combine operators with storage: typed tables, saved reports, the report pipeline."""
