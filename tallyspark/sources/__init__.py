"""Reading the exports and uploads, and writing results."""
