"""Reading landed exports and CSV files; the stored-table layer; the feed fetcher."""
