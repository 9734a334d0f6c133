SELECT * FROM area_ranking WHERE rank <= 3
