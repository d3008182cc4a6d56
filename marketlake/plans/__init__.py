"""Plans: the master-data refresh, the warehouse load and the reports."""
