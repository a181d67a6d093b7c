-- Table-wide n, mean, sample std, linear median, min and max of three price columns.
SELECT 'set_price' AS column_name, count(set_price) AS n, avg(set_price) AS mean,
       stddev_samp(set_price) AS std, quantile_cont(set_price, 0.5) AS median,
       min(set_price) AS min, max(set_price) AS max FROM price_panel
UNION ALL
SELECT 'tcgplayer_price', count(tcgplayer_price), avg(tcgplayer_price), stddev_samp(tcgplayer_price),
       quantile_cont(tcgplayer_price, 0.5), min(tcgplayer_price), max(tcgplayer_price) FROM price_panel
UNION ALL
SELECT 'tcg_months_since_rel', count(tcg_months_since_rel), avg(tcg_months_since_rel),
       stddev_samp(tcg_months_since_rel), quantile_cont(tcg_months_since_rel, 0.5),
       min(tcg_months_since_rel), max(tcg_months_since_rel) FROM price_panel
