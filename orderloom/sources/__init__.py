"""Readers and writers for raw API responses, snapshots, paginated endpoints, databases and the warehouse directory."""
