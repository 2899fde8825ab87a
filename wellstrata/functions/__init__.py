"""Column expressions for cleaning and parsing raw text: whitespace, numbers, dates, URLs, JSON and HTML."""
