"""Jobs that modify a warehouse: staging, loading, importing, maintenance and publication."""
