SELECT from_page AS page_id, from_views AS views FROM period_views WHERE from_page BETWEEN 1 AND 7
