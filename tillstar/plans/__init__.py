"""Jobs over the warehouse: OLAP reports, views, batch and incremental loads."""
