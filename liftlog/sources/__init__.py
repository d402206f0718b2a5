"""Reading the landing area and the stored layer tables."""
