"""Jobs that write the warehouse: full loads, dimensions, the fact and incremental changes."""
