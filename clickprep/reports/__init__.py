"""Read-only reports on the logs and training sets."""
