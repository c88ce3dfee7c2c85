"""Write results: dated exports, partitioned directories, atomic loads and database tables."""
