"""Order analytics for an electronics retailer: revenue, price spreads and synthetic upscaling."""
