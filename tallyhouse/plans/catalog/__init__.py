"""The product catalog and the raw supplier offers it is loaded from."""
