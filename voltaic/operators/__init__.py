"""DataFrame -> DataFrame operators: cleaning, features, reports and statistics."""
