"""Batch jobs that modify warehouse tables. Writes are staged in a release and published atomically."""
