"""Plans: the retention flow wired over a folder of raw tables, and the batch jobs."""
