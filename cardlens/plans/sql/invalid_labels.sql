-- Annotation rows whose raw label is null or not one of the six labels.
SELECT * FROM label_log
WHERE category IS NULL OR category NOT IN ('Starter', 'Handtrap', 'Extender', 'Board Breaker', 'Garnet', 'None')
