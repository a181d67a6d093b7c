-- Every row of the greatest pull time, repeats kept.
SELECT * FROM price_panel WHERE time_pulled = (SELECT max(time_pulled) FROM price_panel)
