"""Column expressions shared by every job: text cleaning, date and number parsing, geometry,
spectral indices and small statistical helpers. All return native Spark columns unless noted."""
