"""Source readers for trip CSV files, zip archives, station feeds and Parquet exports."""
