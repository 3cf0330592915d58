"""End-to-end jobs that read inputs and publish warehouse tables."""
