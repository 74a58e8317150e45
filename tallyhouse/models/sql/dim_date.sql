SELECT * FROM calendar_days WHERE date_id BETWEEN DATE '2018-01-01' AND DATE '2030-12-30'
