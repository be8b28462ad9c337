"""Column expressions: text cleaning, money, dates and display formats."""
