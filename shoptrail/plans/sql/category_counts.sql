SELECT category_id, click_count, order_count, pay_count FROM period_categories
