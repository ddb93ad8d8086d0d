"""Column expressions shared by the models: dates and times, distances and station ids."""
