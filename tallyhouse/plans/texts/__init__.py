"""Word counts and text cleaning for titles, reviews and long documents."""
