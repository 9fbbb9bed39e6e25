"""Activity and transaction message logic shared by batch and streaming jobs."""
