"""Writers for the warehouse tables and file snapshots."""
