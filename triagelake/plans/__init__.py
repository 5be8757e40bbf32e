"""Jobs that populate the lakehouse, defining their sources, execution order and output locations."""
