SELECT request_id, page, position, run_date, provider, endpoint, item_id, item_name FROM page_items
