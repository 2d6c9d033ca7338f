SELECT unnest(['orders_raw', 'order_items_raw', 'customers_raw', 'products_raw']) AS raw_table
