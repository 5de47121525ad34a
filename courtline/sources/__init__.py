"""Reading, cleaning and writing the landed feeds."""
