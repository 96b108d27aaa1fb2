"""The raw layer: land API responses as JSON pages and parse the pages into entries."""
