SELECT DISTINCT Month FROM dim_orders
