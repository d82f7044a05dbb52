-- The ids of inserted rows are free, so craftsman_id is left out.
WITH $staged, $merged_craftsmen
SELECT * EXCLUDE (craftsman_id, differs) FROM merged_craftsmen
