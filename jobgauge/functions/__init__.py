"""Column expressions for text cleaning, derived advert fields and skill matching."""
