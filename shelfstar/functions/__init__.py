"""Column expressions for cleansing raw text and deriving calendar attributes."""
