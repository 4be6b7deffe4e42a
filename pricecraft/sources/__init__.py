"""Input tables, settings sheets, history and versioned stores."""
