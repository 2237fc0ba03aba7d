"""End-to-end jobs and reports over the raw tables of a data folder."""
