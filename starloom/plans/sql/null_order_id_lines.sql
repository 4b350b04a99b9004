SELECT * FROM source_sales WHERE Order_Id IS NULL
