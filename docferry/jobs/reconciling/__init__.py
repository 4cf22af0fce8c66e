"""Jobs that reconcile an index with its source and repair differences."""
