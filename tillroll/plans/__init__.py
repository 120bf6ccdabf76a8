"""End-to-end jobs: each takes a session and a folder of tables and returns a DataFrame."""
