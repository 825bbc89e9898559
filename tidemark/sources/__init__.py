"""I/O for warehouse tables, landed provider files and shared scratch storage."""
