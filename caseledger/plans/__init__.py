"""Plans: the reports over the case table and the end-to-end jobs."""
