SELECT id AS user_id, * EXCLUDE (id) FROM shop_users
