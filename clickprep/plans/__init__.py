"""End-to-end batch jobs. Each writes warehouse tables and is safe to rerun."""
