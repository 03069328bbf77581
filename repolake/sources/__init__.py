"""Reading the raw tables, and the stored tables and lake the jobs publish."""
