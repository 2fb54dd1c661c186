"""Column expressions shared by the jobs: reading text fields, times and words."""
