-- Purchase lines delivered to exactly one site address.
SELECT * FROM purchase_results WHERE delivery_address = '第1工場 受入口A'
