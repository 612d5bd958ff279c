SELECT * FROM bar_updates WHERE fetched_at < DATE '2025-01-01'
