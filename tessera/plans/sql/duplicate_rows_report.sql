-- Whole box-score rows occurring more than once.
SELECT *, count(*) AS occurrences FROM game_details GROUP BY ALL HAVING count(*) > 1
