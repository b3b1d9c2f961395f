"""DataFrame -> DataFrame building blocks of the hourly, daily and analysis flows."""
