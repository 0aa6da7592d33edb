"""Jobs that inspect and clean price and weather readings."""
