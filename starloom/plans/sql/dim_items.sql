SELECT * FROM dim_items
