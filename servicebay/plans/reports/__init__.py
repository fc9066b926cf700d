"""Standard queries and reports, and the job that publishes them."""
