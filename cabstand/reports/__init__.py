"""Trip reports: lookups, revenue, tips, traffic, and graph analysis of zones and bases."""
