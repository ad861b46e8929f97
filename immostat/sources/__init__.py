"""Reading and writing: delimited sale files, the raw zone, archives,
catalogues and the two stored monthly tables."""
