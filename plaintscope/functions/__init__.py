"""Column functions composed of Spark built-ins. They accept Column objects or column names."""
