SELECT DISTINCT Order_Id FROM source_sales
