"""Column expressions: dates, month labels, record parsing and text rendering."""
