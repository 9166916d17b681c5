"""Jobs and named queries: each takes a session and the folder of input tables."""
