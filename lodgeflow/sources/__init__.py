"""Reading staging feeds and landed files, and storing warehouse tables."""
