"""Jobs that build and update the warehouse tables."""
