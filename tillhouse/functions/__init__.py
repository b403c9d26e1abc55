"""Native Spark expressions for cell values and amounts. A ``Cell`` argument is a Column or a column name."""
