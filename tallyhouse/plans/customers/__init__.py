"""The customer mart and the spend, rating and category reports built on it."""
