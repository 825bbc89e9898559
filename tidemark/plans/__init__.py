"""Jobs that read and write the warehouse. Each is safe to rerun after a failure at any point."""
