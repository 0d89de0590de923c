"""Fixed schemas and checked readers of the feeds, for batch and streams."""
