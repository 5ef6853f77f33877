"""Schema definitions, feed readers and the tables maintained by the jobs."""
