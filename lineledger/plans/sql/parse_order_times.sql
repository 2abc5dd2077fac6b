SELECT order_item_id, order_date_dateorders AS order_ts_raw, shipping_date_dateorders AS ship_ts_raw,
       order_ts, ship_ts, order_date, ship_date
FROM silver
