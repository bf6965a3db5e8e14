"""I/O for input datasets, warehouse tables, JSON exports and shared scratch space."""
