"""Feature engineering for ads: listing history, calendar, price, tabular and text features."""
