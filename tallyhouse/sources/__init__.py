"""Table definitions and storage: input directories, warehouses and scratch space."""
