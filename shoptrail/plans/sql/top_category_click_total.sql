SELECT count(*) AS click_total
FROM category_rows
WHERE in_period AND kind = 'click' AND category_id IN (SELECT category_id FROM period_categories WHERE rank <= 10)
