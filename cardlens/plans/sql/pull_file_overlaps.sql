-- Pull times held by more than one landed file, per file, with row counts.
WITH pf AS (SELECT time_pulled, source_file, count(*) AS rows FROM price_panel GROUP BY ALL),
s AS (SELECT time_pulled, count(*) AS files FROM pf GROUP BY time_pulled HAVING count(*) > 1)
SELECT pf.time_pulled, pf.source_file, pf.rows, s.files FROM pf JOIN s USING (time_pulled)
