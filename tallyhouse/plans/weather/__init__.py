"""Mean temperatures by city and district."""
