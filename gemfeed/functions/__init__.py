"""Column expressions shared by the jobs: time arithmetic, feed JSON coding and seeded draws."""
