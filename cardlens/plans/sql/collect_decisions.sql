-- Winner and loser of every judged comparison; null for invalid decisions.
SELECT item1, item2, decision,
       CASE lower(trim(decision)) WHEN 'text1' THEN item1 WHEN 'text2' THEN item2 END AS winner,
       CASE lower(trim(decision)) WHEN 'text1' THEN item2 WHEN 'text2' THEN item1 END AS loser
FROM pair_judgments
