SELECT * FROM dim_address
