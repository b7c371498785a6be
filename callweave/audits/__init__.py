"""Reports on source data quality and on records dropped during loading."""
