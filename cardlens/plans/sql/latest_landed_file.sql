-- Every row of the file with the greatest landing time, greatest name on a tie.
SELECT * FROM price_panel
WHERE source_file = (SELECT arg_max_null(source_file, (landed_at, source_file)) FROM price_panel)
