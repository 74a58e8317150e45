SELECT * FROM product_table WHERE list_position <= 20
